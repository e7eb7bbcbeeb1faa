"""The speed store's snapshot history, computed from recorded traffic.

Replaying the live log with one micro-batch per minute of record time makes
the speed job store, after each minute e, the four views over every record
up to e. This module computes that whole history in one batch job. One scan
and one grouped sum give the live counts per (metric, key, minute); running
totals over minutes give the counts that changed in each minute, which is
also what the ``update``-mode count job appends. Each total holds from its
minute until the key next changes, and every minute's view is read off
those intervals: all of them for the monthly totals, the top five dates and
the least busy node through :func:`rasflow.operators.intervals.top_k_covering`,
which never expands keys over minutes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rasflow.operators.counts import live_metric_rows
from rasflow.operators.intervals import top_k_covering
from rasflow.schema import (
    APP_BUSY_NUM,
    DATE_COUNT,
    ERRORS_COUNT,
    FATAL_ERROR_COUNTS,
    RESYNCH_COUNT,
    SMALLEST_APPBUSY_NODE,
    TOP5_DATES,
    TOTAL_RESYNCH_COUNTS,
)

_UNTIL_NOW = Window.unboundedPreceding, Window.currentRow


def minute_epochs(records: DataFrame, time_col: str = "timestamp") -> Column:
    """Whole minutes from the first record's UTC minute to each record's minute."""
    minute = (F.unix_seconds(F.date_trunc("minute", time_col)) / 60).cast("bigint")
    first = records.select(F.min(minute)).scalar()
    return minute - first


def _intervals(changes: DataFrame, key: str, value: str, end: Column) -> DataFrame:
    """Each running total with the minutes ``[start, end)`` it holds for.

    ``changes`` has a key's total (``n``) at every minute its count changed;
    a total holds until the key's next change, the last one until ``end``.
    """
    w = Window.partitionBy("key").orderBy("epoch_id")
    return changes.select(
        F.col("key").alias(key),
        F.col("n").alias(value),
        F.col("epoch_id").alias("start"),
        F.coalesce(F.lead("epoch_id").over(w), end).alias("end"),
    )


def snapshot_history(events: DataFrame) -> dict[str, DataFrame]:
    """Every minute's snapshot of the four speed views.

    ``events`` are live events with an ``epoch_id`` (minute) column. Each
    result has the view's own columns plus ``epoch_id``; only minutes that
    hold records have snapshots.
    """
    return snapshot_history_from_changes(changed_counts(live_metric_rows(events, keep=("epoch_id",))))


def snapshot_history_from_changes(changes: DataFrame) -> dict[str, DataFrame]:
    """The four speed views per minute, from the running counts that changed in it.

    ``changes`` holds ``metric, key, n, epoch_id`` (see :func:`changed_counts`).
    Every event feeds the fatal error count, so its rows mark the minutes
    that hold records.
    """

    def metric(name: str) -> DataFrame:
        return changes.where(F.col("metric") == name)

    errors = metric(ERRORS_COUNT).select(F.col("n").alias("errors_count"), "epoch_id")
    epochs = errors.select("epoch_id")
    end = epochs.select(F.max("epoch_id") + 1).scalar()
    points = epochs.withColumnRenamed("epoch_id", "point")

    months = _intervals(metric(RESYNCH_COUNT), "year_month", "total_resynch_counts", end)
    resynch = months.select(
        "year_month", "total_resynch_counts", F.explode(F.sequence("start", F.col("end") - 1)).alias("epoch_id")
    ).join(epochs, "epoch_id")

    dates = _intervals(metric(DATE_COUNT), "date", "count", end)
    top5 = top_k_covering(dates, points, 5, [F.desc("count"), F.asc_nulls_first("date")]).select(
        "date", "count", F.col("point").alias("epoch_id")
    )

    busy = _intervals(metric(APP_BUSY_NUM), "node", "app_busy_num", end)
    least = top_k_covering(busy, points, 1, [F.asc("app_busy_num"), F.asc_nulls_first("node")]).select(
        "node", "app_busy_num", F.col("point").alias("epoch_id")
    )

    return {
        FATAL_ERROR_COUNTS: errors,
        TOTAL_RESYNCH_COUNTS: resynch.select("year_month", "total_resynch_counts", "epoch_id"),
        TOP5_DATES: top5,
        SMALLEST_APPBUSY_NODE: least,
    }


def changed_counts(metric_rows: DataFrame) -> DataFrame:
    """The counts a per-minute ``update``-mode job appends: changed keys per minute.

    ``metric_rows`` has ``metric, key, n, epoch_id`` per event. Each
    (metric, key) gets a row in every minute in which it received events,
    holding its running total at the end of that minute.
    """
    deltas = metric_rows.groupBy("metric", "key", "epoch_id").agg(F.sum("n").alias("delta"))
    w = Window.partitionBy("metric", "key").orderBy("epoch_id").rowsBetween(*_UNTIL_NOW)
    return deltas.select("metric", "key", F.sum("delta").over(w).cast("bigint").alias("n"), "epoch_id")
