"""Running views over the live record stream.

Four stateful queries keep the first four batch questions current. Each is
the batch analysis applied to the streaming event frame, in ``complete``
mode, so every micro-batch emits the whole current answer; ``foreachBatch``
stores it as that epoch's snapshot. State lives in the checkpoint, so a
restart resumes the totals, and a retried epoch overwrites its own snapshot.
There is no watermark: these are all-time totals, late events always count,
and state holds one row per month, date or node seen.

The same four views also come from one query (``start_shared_speed_views``):
it keeps the uncut live counts as its only state and ranks all four views
from them in each micro-batch, so the bus is read and parsed once.

``stream_counts`` is the exact alternative: one query keeping uncut counts
per (metric, key) in ``update`` mode, appending only the changed counts.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rasflow.functions.parsing import decode_payload, parse_log_lines
from rasflow.operators import analyses
from rasflow.operators.counts import running_counts
from rasflow.schema import (
    APP_BUSY_NUM,
    DATE_COUNT,
    ERRORS_COUNT,
    FATAL_ERROR_COUNTS,
    RESYNCH_COUNT,
    SMALLEST_APPBUSY_NODE,
    SPEED_VIEWS,
    TOP5_DATES,
    TOTAL_RESYNCH_COUNTS,
)
from rasflow.sources.merging import MergingWriter
from rasflow.sources.records import read_log_stream
from rasflow.sources.store import ViewStore

# The running analysis behind each speed view.
SPEED_ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    FATAL_ERROR_COUNTS: analyses.fatal_error_count,
    TOTAL_RESYNCH_COUNTS: analyses.resynch_by_month,
    TOP5_DATES: analyses.top_dates,
    SMALLEST_APPBUSY_NODE: analyses.least_busy_node,
}

# The deployed speed job: a new micro-batch every minute.
DEPLOYED_TRIGGER = {"processingTime": "1 minute"}
# Replays: everything available now, then stop.
REPLAY_TRIGGER = {"availableNow": True}

STREAM_COUNTS = "stream_counts"


def stream_events(records: DataFrame, encoding: str = "raw") -> DataFrame:
    """Events of a record stream: payload text parsed as a log line.

    ``raw`` keeps any JSON quoting in the text, as the deployed job does;
    ``json`` removes it first.
    """
    lines = records.select(decode_payload(F.col("value"), encoding).alias("line"))
    return parse_log_lines(lines, column="line")


class SnapshotWriter:
    """``foreachBatch`` sink storing each micro-batch's result under its epoch."""

    def __init__(self, store: ViewStore, name: str, keep_history: bool = True):
        self.store = store
        self.name = name
        self.keep_history = keep_history

    def __call__(self, df: DataFrame, epoch_id: int) -> None:
        if self.keep_history:
            self.store.append_snapshot(df, epoch_id, self.name)
        else:
            self.store.overwrite_snapshot(df, epoch_id, self.name)


def start_speed_views(
    records: DataFrame,
    store: ViewStore,
    checkpoint_root: str,
    trigger: dict | None = None,
    keep_history: bool = True,
    views: Iterable[str] = SPEED_VIEWS,
    encoding: str = "raw",
    merge_after: int = 0,
) -> list[StreamingQuery]:
    """Start one running query per speed view; returns the started queries.

    ``keep_history`` appends every snapshot (the serving layer reads them
    all); otherwise each view holds only its newest snapshot. With
    ``merge_after``, snapshots are merged after every so many micro-batches,
    so that a job that runs for months leaves few files.
    """
    events = stream_events(records, encoding)
    started = []
    for name in views:
        merging = keep_history and merge_after
        writer = MergingWriter(store, name, merge_after) if merging else SnapshotWriter(store, name, keep_history)
        query = (
            SPEED_ANALYSES[name](events)
            .writeStream.outputMode("complete")
            .foreachBatch(writer)
            .option("checkpointLocation", f"{checkpoint_root}/{name}")
            .trigger(**(trigger or DEPLOYED_TRIGGER))
            .start()
        )
        started.append(query)
    return started


def run_speed_views(
    records: DataFrame,
    store: ViewStore,
    checkpoint_root: str,
    trigger: dict | None = None,
    keep_history: bool = True,
) -> None:
    """The speed job: start the four running views and block until they end.

    The first failure of any query is raised.
    """
    await_all(start_speed_views(records, store, checkpoint_root, trigger, keep_history))


def live_views_from_counts(counts: DataFrame) -> dict[str, DataFrame]:
    """The four speed views, ranked from uncut live counts (``metric, key, n``)."""

    def metric(name: str) -> DataFrame:
        return counts.where(F.col("metric") == name)

    return {
        FATAL_ERROR_COUNTS: metric(ERRORS_COUNT).agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("errors_count")
        ),
        TOTAL_RESYNCH_COUNTS: metric(RESYNCH_COUNT).select(
            F.col("key").alias("year_month"), F.col("n").alias("total_resynch_counts")
        ),
        TOP5_DATES: metric(DATE_COUNT)
        .orderBy(F.desc("n"), F.asc_nulls_first("key"))
        .limit(5)
        .select(F.col("key").alias("date"), F.col("n").alias("count")),
        SMALLEST_APPBUSY_NODE: metric(APP_BUSY_NUM)
        .orderBy(F.asc("n"), F.asc_nulls_first("key"))
        .limit(1)
        .select(F.col("key").alias("node"), F.col("n").alias("app_busy_num")),
    }


class SharedSnapshotWriter:
    """``foreachBatch`` sink ranking all four views from one micro-batch's complete counts."""

    def __init__(self, store: ViewStore, keep_history: bool = True):
        self.writers = [SnapshotWriter(store, name, keep_history) for name in SPEED_VIEWS]

    def __call__(self, counts: DataFrame, epoch_id: int) -> None:
        counts = counts.persist()
        try:
            views = live_views_from_counts(counts)
            for writer in self.writers:
                writer(views[writer.name], epoch_id)
        finally:
            counts.unpersist()


def start_shared_speed_views(
    records: DataFrame,
    store: ViewStore,
    checkpoint_root: str,
    trigger: dict | None = None,
    keep_history: bool = True,
    encoding: str = "raw",
) -> StreamingQuery:
    """The four speed views from one streaming query.

    One stateful aggregation keeps the uncut live counts; each micro-batch
    hands the complete counts to a sink that ranks the four views and stores
    them as that epoch's snapshots. The bus is read and parsed once and
    state is kept once, instead of four times; the stored snapshots equal
    those of :func:`start_speed_views`.
    """
    return (
        running_counts(stream_events(records, encoding))
        .writeStream.outputMode("complete")
        .foreachBatch(SharedSnapshotWriter(store, keep_history))
        .option("checkpointLocation", f"{checkpoint_root}/shared_speed_views")
        .trigger(**(trigger or DEPLOYED_TRIGGER))
        .start()
    )


def restart_after_fold(
    spark,
    offsets_path: str,
    store: ViewStore,
    checkpoint_root: str,
    trigger: dict | None = None,
    **bus_options: str,
) -> list[StreamingQuery]:
    """Start the speed views afresh on the bus, where folded history ends.

    ``offsets_path`` holds the per-topic starting offsets written when the
    live events were folded into history; ``store`` and ``checkpoint_root``
    must be new, so that no event is counted in both layers.
    """
    started = []
    for row in spark.read.json(offsets_path).collect():
        offsets = f'{{"{row["topic"]}": {row["offsets"]}}}'
        records = read_log_stream(spark, source="kafka", subscribe=row["topic"], startingOffsets=offsets, **bus_options)
        started += start_speed_views(records, store.layer(row["topic"]), f"{checkpoint_root}/{row['topic']}", trigger)
    return started


def stream_fatal_error_count(records: DataFrame, store: ViewStore, checkpoint_root: str, trigger=None):
    """Running fatal error count, one snapshot per micro-batch."""
    return start_speed_views(records, store, checkpoint_root, trigger, views=(FATAL_ERROR_COUNTS,))[0]


def stream_resynch_by_month(records: DataFrame, store: ViewStore, checkpoint_root: str, trigger=None):
    """Running re-synch counts per unpadded month, zero months included."""
    return start_speed_views(records, store, checkpoint_root, trigger, views=(TOTAL_RESYNCH_COUNTS,))[0]


def stream_top_dates(records: DataFrame, store: ViewStore, checkpoint_root: str, trigger=None):
    """Running top five raw dates."""
    return start_speed_views(records, store, checkpoint_root, trigger, views=(TOP5_DATES,))[0]


def stream_least_busy_node(records: DataFrame, store: ViewStore, checkpoint_root: str, trigger=None):
    """Running node with the fewest application busy events."""
    return start_speed_views(records, store, checkpoint_root, trigger, views=(SMALLEST_APPBUSY_NODE,))[0]


def await_all(queries: Iterable[StreamingQuery], poll_seconds: float = 0.2) -> None:
    """Wait until every query has ended. As soon as one fails, the others are stopped and its error is raised."""
    queries = list(queries)
    while any(query.isActive for query in queries) or any(query.exception() for query in queries):
        for query in queries:
            if not query.isActive and (error := query.exception()):
                for other in queries:
                    other.stop()
                raise error
        time.sleep(poll_seconds)


def stop_after_first_trigger(queries: Iterable[StreamingQuery], poll_seconds: float = 0.2) -> None:
    """Stop each query once its first micro-batch has completed.

    Over landed records the first trigger takes every file present, so this
    replays a processing-time job without waiting out its interval. A query
    that failed raises its error.
    """
    for query in queries:
        while query.isActive and (query.lastProgress is None or query.status["isTriggerActive"]):
            time.sleep(poll_seconds)
        error = query.exception()
        query.stop()
        if error is not None:
            raise error


def start_stream_counts(
    records: DataFrame,
    store: ViewStore,
    checkpoint_root: str,
    trigger: dict | None = None,
    encoding: str = "raw",
) -> StreamingQuery:
    """One running query for all four live metrics, appending changed counts per epoch."""
    return (
        running_counts(stream_events(records, encoding))
        .writeStream.outputMode("update")
        .foreachBatch(SnapshotWriter(store, STREAM_COUNTS, keep_history=True))
        .option("checkpointLocation", f"{checkpoint_root}/{STREAM_COUNTS}")
        .trigger(**(trigger or DEPLOYED_TRIGGER))
        .start()
    )
