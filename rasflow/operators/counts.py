"""Uncut counts per (metric, key), the common currency of both layers.

Each event is exploded into one row per metric it feeds (a key and a count)
and one grouped sum yields every count at once. Spark combines the rows
inside each map task before the shuffle, so a key that holds a third of all
events (the busiest node, the commonest date) costs one row per task, not
one per event. The batch views are ranked from these counts, the live layer
keeps the same four live metrics running, and the exact merge adds the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rasflow.functions.keys import year_month
from rasflow.functions.predicates import (
    LUSTRE_MOUNT_FAILED,
    RESYNCH_STATE,
    has_level,
    is_app_busy,
    is_fatal_internal_error,
    matched,
    message_contains,
)
from rasflow.schema import APP_BUSY_NUM, DATE_COUNT, ERRORS_COUNT, LIVE_METRICS, RESYNCH_COUNT

# Metrics kept only by the batch layer.
LEVEL_COUNT = "level_count"
FATAL_NODE_COUNT = "fatal_node_count"
MESSAGE_COUNT = "message_count"
EARLIEST_MATCH = "earliest_match"

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("at", T.TimestampType()),
        T.StructField("at_missing", T.BooleanType()),
    ]
)


def _row(metric: str, key: Column, n: Column, at: Column | None = None) -> Column:
    return F.struct(
        F.lit(metric).alias("metric"),
        key.cast("string").alias("key"),
        n.cast("bigint").alias("n"),
        (at if at is not None else F.lit(None)).cast("timestamp").alias("at"),
        (F.col("datetime").isNull() if at is not None else F.lit(False)).alias("at_missing"),
    )


def metric_rows(events: DataFrame, with_history_metrics: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (event, metric it feeds): ``metric, key, n, at, at_missing``.

    The four live metrics come first: the fatal error count (every event,
    1 or 0, so the row exists), re-synch matches per unpadded month (every
    event, so months without a match appear with 0), events per raw date,
    and application busy events per node (matching events only). The batch
    layer adds events per level, FATAL events per node, events per message
    and the earliest time of a Lustre mount failure. ``keep`` names event
    frame columns carried onto every row.
    """
    one = F.lit(1)
    rows = [
        _row(ERRORS_COUNT, F.lit(None), matched(is_fatal_internal_error()).cast("int")),
        _row(RESYNCH_COUNT, year_month(), matched(message_contains(RESYNCH_STATE)).cast("int")),
        _row(DATE_COUNT, F.col("date"), one),
        F.when(matched(is_app_busy()), _row(APP_BUSY_NUM, F.col("node"), one)),
    ]
    if with_history_metrics:
        rows += [
            _row(LEVEL_COUNT, F.col("level"), one),
            F.when(matched(has_level("FATAL")), _row(FATAL_NODE_COUNT, F.col("node"), one)),
            _row(MESSAGE_COUNT, F.col("message_content"), one),
            F.when(
                message_contains(LUSTRE_MOUNT_FAILED),
                _row(EARLIEST_MATCH, F.lit(None), one, F.col("datetime")),
            ),
        ]
    return events.select(*keep, F.inline(F.array(*rows))).where(F.col("metric").isNotNull())


def sum_metric_rows(rows: DataFrame) -> DataFrame:
    """Add metric rows per (metric, key); NULL keys form groups of their own."""
    return rows.groupBy("metric", "key").agg(
        F.sum("n").alias("n"),
        F.min("at").alias("at"),
        F.max("at_missing").alias("at_missing"),
    )


def history_counts(events: DataFrame) -> DataFrame:
    """Every uncut batch count, from one pass and one shuffle."""
    return sum_metric_rows(metric_rows(events))


def live_metric_counts(counts: DataFrame) -> DataFrame:
    """The four live metrics of a counts table, as ``metric, key, n``.

    The fatal error count row is present even for empty input.
    """
    live = counts.where(F.col("metric").isin(*LIVE_METRICS)).select("metric", "key", "n")
    errors = counts.where(F.col("metric") == ERRORS_COUNT).agg(
        F.lit(ERRORS_COUNT).alias("metric"),
        F.lit(None).cast("string").alias("key"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"),
    )
    return live.where(F.col("metric") != ERRORS_COUNT).unionByName(errors)


def live_metric_rows(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The four live metrics of each event as ``metric, key, n`` rows."""
    return metric_rows(events, with_history_metrics=False, keep=keep).select(*keep, "metric", "key", "n")


def running_counts(events: DataFrame) -> DataFrame:
    """Uncut counts per (metric, key) over an event frame or stream."""
    return live_metric_rows(events).groupBy("metric", "key").agg(F.sum("n").cast("bigint").alias("n"))
