"""Serving-layer jobs, each a function of (spark, root).

History is ``log_lines`` run through the batch layer into a store; the live
layer is the per-minute snapshot store of the recorded ``stream_records``.
The served figures read both stores, as the serving routes do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rasflow.operators import serving
from rasflow.operators.counts import live_metric_counts
from rasflow.operators.reports import export_record, report_record, stacked
from rasflow.plans import batch, history
from rasflow.plans.history import batch_store, log_events
from rasflow.plans.speed import changed_count_store, latest_counts, read_snapshots, snapshot_store
from rasflow.schema import (
    APP_BUSY_NUM,
    DATE_COUNT,
    EARLIEST_FATAL_KERNEL_DATE,
    ERRORS_COUNT,
    FATAL_ERROR_COUNTS,
    FATAL_NODE_FREQUENCY,
    MESSAGE_CONTENT_FREQUENCY,
    METRIC_SCHEMA,
    RESYNCH_COUNT,
    SMALLEST_APPBUSY_NODE,
    TOP5_DATES,
    TOTAL_RESYNCH_COUNTS,
)
from rasflow.sources.store import ViewStore
from rasflow.streaming.speed import STREAM_COUNTS

# Batch views the realtime report passes through unchanged.
HISTORY_ONLY = (TOTAL_RESYNCH_COUNTS, EARLIEST_FATAL_KERNEL_DATE, FATAL_NODE_FREQUENCY, MESSAGE_CONTENT_FREQUENCY)


def history_store(spark: SparkSession, root: str) -> ViewStore:
    store = batch_store(spark)
    batch.run_batch_views(spark, log_events(spark, root), store)
    return store


def _snapshots(spark: SparkSession, root: str, name: str, live: ViewStore | None) -> DataFrame:
    """The stored snapshots of one speed view; without a store, those of a replay that keeps only this view."""
    return read_snapshots(spark, live or snapshot_store(spark, root, views=(name,)), name)


def _history_view(spark: SparkSession, root: str, name: str, hist: ViewStore | None) -> DataFrame:
    """One batch view from a store; without one, answered from the log by its own question."""
    return batch.read_batch_view(spark, hist, name) if hist else HISTORY_QUESTIONS[name](spark, root)


HISTORY_QUESTIONS = {
    FATAL_ERROR_COUNTS: history.fatal_error_count,
    SMALLEST_APPBUSY_NODE: history.least_busy_node,
    TOP5_DATES: history.top_dates,
}


def snapshot_error_sum(spark: SparkSession, root: str, live: ViewStore | None = None) -> DataFrame:
    """The served live error figure: the sum over all stored snapshots."""
    return serving.snapshot_error_sum(_snapshots(spark, root, FATAL_ERROR_COUNTS, live))


def snapshot_resynch_avg(spark: SparkSession, root: str, live: ViewStore | None = None) -> DataFrame:
    return serving.snapshot_resynch_avg(_snapshots(spark, root, TOTAL_RESYNCH_COUNTS, live))


def snapshot_top_dates(spark: SparkSession, root: str, live: ViewStore | None = None) -> DataFrame:
    return serving.snapshot_top_dates(_snapshots(spark, root, TOP5_DATES, live))


def snapshot_least_busy_node(spark: SparkSession, root: str, live: ViewStore | None = None) -> DataFrame:
    return serving.snapshot_least_busy_node(_snapshots(spark, root, SMALLEST_APPBUSY_NODE, live))


def merge_error_counts(
    spark: SparkSession, root: str, hist: ViewStore | None = None, live: ViewStore | None = None
) -> DataFrame:
    """History's fatal errors plus the live figure, from the given stores or from the tables."""
    return serving.merge_error_counts(
        _history_view(spark, root, FATAL_ERROR_COUNTS, hist), snapshot_error_sum(spark, root, live)
    )


def merge_least_busy_node(
    spark: SparkSession, root: str, hist: ViewStore | None = None, live: ViewStore | None = None
) -> DataFrame:
    """The least busy node of both layers, from the given stores or from the tables."""
    return serving.merge_least_busy_node(
        _history_view(spark, root, SMALLEST_APPBUSY_NODE, hist), snapshot_least_busy_node(spark, root, live)
    )


def merge_top_dates(
    spark: SparkSession, root: str, hist: ViewStore | None = None, live: ViewStore | None = None
) -> DataFrame:
    """The top dates of both layers, from the given stores or from the tables."""
    return serving.merge_top_dates(_history_view(spark, root, TOP5_DATES, hist), snapshot_top_dates(spark, root, live))


def _report(record: DataFrame, store: ViewStore, name: str) -> DataFrame:
    """Export the record beside the views it was built from, and return it."""
    export_record(record, store.path(f"reports/{name}"))
    return record


def batch_report(spark: SparkSession, root: str, hist: ViewStore | None = None) -> DataFrame:
    """The batch report record, read from the stored batch views.

    With ``hist``, the store of an earlier batch run, the log isn't read.
    """
    hist = hist or history_store(spark, root)
    record = report_record(batch.read_stacked_views(spark, hist))
    return _report(record, hist, "batch_report")


def realtime_stacked(spark: SparkSession, hist: ViewStore, live: ViewStore) -> DataFrame:
    """The served realtime results, stacked: three merged, the rest from history."""
    past = batch.read_stacked_views(spark, hist).where(F.col("view").isin(*HISTORY_ONLY))
    errors = serving.merge_error_counts(
        batch.read_batch_view(spark, hist, FATAL_ERROR_COUNTS),
        serving.snapshot_error_sum(read_snapshots(spark, live, FATAL_ERROR_COUNTS)),
    )
    busy = serving.merge_least_busy_node(
        batch.read_batch_view(spark, hist, SMALLEST_APPBUSY_NODE),
        serving.snapshot_least_busy_node(read_snapshots(spark, live, SMALLEST_APPBUSY_NODE)),
    )
    dates_ranked = serving.merge_top_dates_ranked(
        batch.read_batch_view(spark, hist, TOP5_DATES),
        serving.snapshot_top_dates(read_snapshots(spark, live, TOP5_DATES)),
    )
    return (
        past.unionByName(stacked(errors, FATAL_ERROR_COUNTS, None, "errors_count"))
        .unionByName(stacked(busy, SMALLEST_APPBUSY_NODE, "node", "app_busy_num"))
        .unionByName(
            dates_ranked.select(
                F.lit(TOP5_DATES).alias("view"),
                F.col("position").cast("int"),
                F.col("date").alias("item"),
                F.col("count").cast("bigint").alias("n"),
                F.lit(None).cast("timestamp").alias("at"),
            )
        )
    )


def realtime_report(
    spark: SparkSession, root: str, hist: ViewStore | None = None, live: ViewStore | None = None
) -> DataFrame:
    """The realtime record as served, overcounting included; from the given stores or from the tables."""
    hist, live = hist or history_store(spark, root), live or snapshot_store(spark, root)
    record = report_record(realtime_stacked(spark, hist, live), resynch_field="total_resynch_counts")
    return _report(record, hist, "realtime_report")


def stored_counts(spark: SparkSession, hist: ViewStore, live: ViewStore) -> DataFrame:
    """The uncut counts of both layers' stores, added per metric and key."""
    history_counts = live_metric_counts(batch.read_counts(spark, hist))
    return serving.merge_counts(history_counts, serving.latest_counts(live.read_snapshots(spark, STREAM_COUNTS, METRIC_SCHEMA)))


def merge_counts(
    spark: SparkSession, root: str, hist: ViewStore | None = None, live: ViewStore | None = None
) -> DataFrame:
    """Exact merge of history and live counts per metric and key, from the given stores or from the tables."""
    if hist and live:
        return stored_counts(spark, hist, live)
    past = live_metric_counts(batch.read_counts(spark, hist)) if hist else history.batch_counts(spark, root)
    now = live.read_snapshots(spark, STREAM_COUNTS, METRIC_SCHEMA) if live else None
    return serving.merge_counts(past, latest_counts(spark, root) if now is None else serving.latest_counts(now))


def exact_stacked(spark: SparkSession, hist: ViewStore, counts: DataFrame) -> DataFrame:
    """Realtime results ranked from merged uncut counts; the rest from history."""
    past = batch.read_stacked_views(spark, hist).where(
        F.col("view").isin(EARLIEST_FATAL_KERNEL_DATE, FATAL_NODE_FREQUENCY, MESSAGE_CONTENT_FREQUENCY)
    )

    def metric(name: str) -> DataFrame:
        return counts.where(F.col("metric") == name)

    by_count = (F.desc("n"), F.asc_nulls_first("key"))
    busy_order = (F.asc("n"), F.asc_nulls_first("key"))
    return (
        past.unionByName(stacked(metric(ERRORS_COUNT), FATAL_ERROR_COUNTS, None, "n"))
        .unionByName(stacked(metric(RESYNCH_COUNT), TOTAL_RESYNCH_COUNTS, "key", "n", F.asc("key")))
        .unionByName(stacked(metric(DATE_COUNT).orderBy(*by_count).limit(5), TOP5_DATES, "key", "n", *by_count))
        .unionByName(
            stacked(metric(APP_BUSY_NUM).orderBy(*busy_order).limit(1), SMALLEST_APPBUSY_NODE, "key", "n", *busy_order)
        )
    )


def realtime_report_exact(
    spark: SparkSession, root: str, hist: ViewStore | None = None, live: ViewStore | None = None
) -> DataFrame:
    """The corrected realtime record: layers added per key before ranking.

    With the stores of earlier runs of both layers, no log is read.
    """
    hist, live = hist or history_store(spark, root), live or changed_count_store(spark, root)
    record = report_record(
        exact_stacked(spark, hist, stored_counts(spark, hist, live)), resynch_field="total_resynch_counts"
    )
    return _report(record, hist, "realtime_report_exact")
