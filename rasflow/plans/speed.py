"""Speed-layer jobs over recorded live traffic, each a function of (spark, root).

The recorded ``stream_records`` table is replayed as a stream source, so
these run the same Structured Streaming queries a deployment runs against
the bus; the replay trigger processes everything available and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rasflow.operators import serving
from rasflow.operators.counts import live_metric_rows
from rasflow.operators.snapshots import changed_counts, minute_epochs, snapshot_history_from_changes
from rasflow.plans.live import STREAM_RECORDS, live_events, records
from rasflow.schema import (
    FATAL_ERROR_COUNTS,
    METRIC_SCHEMA,
    SMALLEST_APPBUSY_NODE,
    SPEED_VIEWS,
    TOP5_DATES,
    TOTAL_RESYNCH_COUNTS,
)
from rasflow.session import fresh_folder, use_utc
from rasflow.sources.merging import MergingWriter, read_merged
from rasflow.sources.records import read_log_stream
from rasflow.sources.store import ViewStore
from rasflow.sources.tables import table_path
from rasflow.streaming.speed import (
    REPLAY_TRIGGER,
    STREAM_COUNTS,
    await_all,
    start_shared_speed_views,
    DEPLOYED_TRIGGER,
    start_speed_views,
    start_stream_counts,
    stop_after_first_trigger,
)

# Own columns of each speed view, its key and count, and its row order.
SPEED_VIEW_SCHEMAS = {
    FATAL_ERROR_COUNTS: T.StructType([T.StructField("errors_count", T.LongType())]),
    TOTAL_RESYNCH_COUNTS: T.StructType(
        [T.StructField("year_month", T.StringType()), T.StructField("total_resynch_counts", T.LongType())]
    ),
    TOP5_DATES: T.StructType([T.StructField("date", T.StringType()), T.StructField("count", T.LongType())]),
    SMALLEST_APPBUSY_NODE: T.StructType(
        [T.StructField("node", T.StringType()), T.StructField("app_busy_num", T.LongType())]
    ),
}
SPEED_VIEW_FIELDS = {
    FATAL_ERROR_COUNTS: (None, "errors_count", lambda: ()),
    TOTAL_RESYNCH_COUNTS: ("year_month", "total_resynch_counts", lambda: (F.asc("year_month"),)),
    TOP5_DATES: ("date", "count", lambda: (F.desc("count"), F.asc_nulls_first("date"))),
    SMALLEST_APPBUSY_NODE: ("node", "app_busy_num", lambda: (F.asc("app_busy_num"), F.asc_nulls_first("node"))),
}


def record_stream(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_log_stream(spark, table_path(root, STREAM_RECORDS))


def speed_store(spark: SparkSession) -> tuple[ViewStore, str]:
    """A new speed store and the checkpoint folder that belongs to it."""
    folder = fresh_folder(spark, "speed")
    return ViewStore(folder).layer("speed"), f"{folder}/checkpoints"


def stack_speed_view(df: DataFrame, name: str, with_epoch: bool) -> DataFrame:
    """One speed view's rows as ``view, [epoch_id,] position, item, n``."""
    item, count, ordering = SPEED_VIEW_FIELDS[name]
    order = ordering()
    epoch = [F.col("epoch_id").cast("bigint").alias("epoch_id")] if with_epoch else []
    window = Window.partitionBy("epoch_id") if with_epoch else Window.partitionBy(F.lit(0))
    position = F.row_number().over(window.orderBy(*order)) if order else F.lit(1)
    return df.select(
        F.lit(name).alias("view"),
        *epoch,
        position.cast("int").alias("position"),
        (F.col(item) if item else F.lit(None)).cast("string").alias("item"),
        F.col(count).cast("bigint").alias("n"),
    )


def stack_speed_views(views: dict[str, DataFrame], with_epoch: bool = False) -> DataFrame:
    frames = [stack_speed_view(df, name, with_epoch) for name, df in views.items()]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def read_snapshots(spark: SparkSession, store: ViewStore, name: str) -> DataFrame:
    return read_merged(spark, store, name, SPEED_VIEW_SCHEMAS[name])


def final_snapshot(spark: SparkSession, store: ViewStore, name: str) -> DataFrame:
    """The newest stored snapshot of a speed view."""
    snaps = read_snapshots(spark, store, name)
    last = snaps.select(F.max("epoch_id")).scalar()
    return snaps.where(F.col("epoch_id") == last).drop("epoch_id")


def replay_speed_views(spark: SparkSession, root: str, views=SPEED_VIEWS, keep_history: bool = True) -> ViewStore:
    """Run one running query per view over the recorded records until they are all consumed."""
    store, checkpoints = speed_store(spark)
    await_all(start_speed_views(record_stream(spark, root), store, checkpoints, REPLAY_TRIGGER, keep_history, views))
    return store


def replay_shared_speed_views(spark: SparkSession, root: str, keep_history: bool = True) -> ViewStore:
    """Run the one-query speed job over the recorded records until they are all consumed."""
    store, checkpoints = speed_store(spark)
    await_all([start_shared_speed_views(record_stream(spark, root), store, checkpoints, REPLAY_TRIGGER, keep_history)])
    return store


def speed_views(spark: SparkSession, root: str) -> DataFrame:
    """The four running views over all records, as the last snapshot stores them."""
    store = replay_shared_speed_views(spark, root)
    return stack_speed_views({name: final_snapshot(spark, store, name) for name in SPEED_VIEWS})


def speed_views_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """The same views with a store that keeps only the newest snapshot."""
    store = replay_shared_speed_views(spark, root, keep_history=False)
    return stack_speed_views({name: read_snapshots(spark, store, name).drop("epoch_id") for name in SPEED_VIEWS})


def speed_views_as_deployed(spark: SparkSession, root: str) -> DataFrame:
    """The speed store as the deployed job fills it: one-minute processing-time triggers.

    A bus subscription starts at the latest offset; over landed records the
    job takes what is present, and is stopped once that is processed.
    Returns every stored snapshot with the epoch that wrote it.
    """
    store, checkpoints = speed_store(spark)
    stop_after_first_trigger(start_speed_views(record_stream(spark, root), store, checkpoints, DEPLOYED_TRIGGER))
    return stack_speed_views({name: read_snapshots(spark, store, name) for name in SPEED_VIEWS}, with_epoch=True)


def _one_view(spark: SparkSession, root: str, name: str) -> DataFrame:
    store = replay_speed_views(spark, root, views=(name,))
    return final_snapshot(spark, store, name)


def stream_fatal_error_count(spark: SparkSession, root: str) -> DataFrame:
    return _one_view(spark, root, FATAL_ERROR_COUNTS)


def stream_resynch_by_month(spark: SparkSession, root: str) -> DataFrame:
    return _one_view(spark, root, TOTAL_RESYNCH_COUNTS)


def stream_top_dates(spark: SparkSession, root: str) -> DataFrame:
    return _one_view(spark, root, TOP5_DATES)


def stream_least_busy_node(spark: SparkSession, root: str) -> DataFrame:
    return _one_view(spark, root, SMALLEST_APPBUSY_NODE)


def stream_counts(spark: SparkSession, root: str) -> DataFrame:
    """Uncut running counts of the four live metrics, from one streaming query."""
    store, checkpoints = speed_store(spark)
    await_all([start_stream_counts(record_stream(spark, root), store, checkpoints, REPLAY_TRIGGER)])
    return serving.latest_counts(store.read_snapshots(spark, STREAM_COUNTS, METRIC_SCHEMA))


def minute_events(spark: SparkSession, root: str) -> DataFrame:
    """Live events tagged with their replay minute (``epoch_id``)."""
    recs = records(spark, root)
    return live_events(recs.withColumn("epoch_id", minute_epochs(recs)), keep=("epoch_id",))


def changed_count_store(spark: SparkSession, root: str) -> ViewStore:
    """A speed store holding the changed counts a per-minute replay of ``stream_counts`` appends."""
    store, _ = speed_store(spark)
    rows = live_metric_rows(minute_events(spark, root), keep=("epoch_id",))
    store.write_snapshots(changed_counts(rows), STREAM_COUNTS)
    return store


def without_unchanged(history: DataFrame) -> DataFrame:
    """The rows of a changed-count history whose count differs from the one before; a key's first count always stays.

    The store keeps the others too, as they show which minutes hold records.
    """
    before = F.lag("n").over(Window.partitionBy("metric", "key").orderBy("epoch_id"))
    kept = history.withColumn("before", before).where("before IS NULL OR n != before")
    return kept.select("metric", "key", "n", "epoch_id")


def stream_counts_history(spark: SparkSession, root: str) -> DataFrame:
    """Every changed count that a per-minute run of ``stream_counts`` appends, with its epoch."""
    history = changed_count_store(spark, root).read_snapshots(spark, STREAM_COUNTS, METRIC_SCHEMA)
    return without_unchanged(history)


def snapshot_store(spark: SparkSession, root: str, views: tuple[str, ...] = tuple(SPEED_VIEWS)) -> ViewStore:
    """The speed store a per-minute replay fills: changed counts and ``views``.

    The live records are scanned once, for the changed counts; the views
    are derived from that stored table.
    """
    store = changed_count_store(spark, root)
    changes = store.read_snapshots(spark, STREAM_COUNTS, METRIC_SCHEMA)
    histories = snapshot_history_from_changes(changes)
    for name in views:
        store.write_snapshots(histories[name], name)
    return store


def speed_snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    """Every per-minute snapshot of the four speed views, as stored."""
    store = snapshot_store(spark, root)
    return stack_speed_views({name: read_snapshots(spark, store, name) for name in SPEED_VIEWS}, with_epoch=True)


def compact_speed_store(spark: SparkSession, root: str, merges: int = 3) -> DataFrame:
    """All snapshots of the four speed views after the closed epochs were merged several times while more were written.

    The snapshots are those of :func:`speed_snapshot_history`, one folder for
    each epoch as a stream leaves them. At the end the newest epoch is written
    again, as after a failed micro-batch.
    """
    recorded = snapshot_store(spark, root)
    store, _ = speed_store(spark)
    for name, schema in SPEED_VIEW_SCHEMAS.items():
        snapshots = read_snapshots(spark, recorded, name).coalesce(1)
        epochs = sorted(r.epoch_id for r in snapshots.select("epoch_id").distinct().collect())
        writer = MergingWriter(store, name)
        for part in range(merges):
            new = epochs[len(epochs) * part // merges : len(epochs) * (part + 1) // merges]
            if new:
                store.replace_epochs(snapshots.where(F.col("epoch_id").between(new[0], new[-1])), name)
                writer.remember(new)
                writer.merge(spark, schema)
        if epochs:
            writer.merge(spark, schema)
            store.replace_epochs(snapshots.where(F.col("epoch_id") == epochs[-1]), name)
    stored = {name: read_merged(spark, store, name, schema) for name, schema in SPEED_VIEW_SCHEMAS.items()}
    return stack_speed_views(stored, with_epoch=True)


def latest_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current live count per metric and key, from the appended changed counts."""
    store = changed_count_store(spark, root)
    return serving.latest_counts(store.read_snapshots(spark, STREAM_COUNTS, METRIC_SCHEMA))
