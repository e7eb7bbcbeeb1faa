"""Both layers in one store, and history taking over from the live layer.

The store keeps the typed history table and, for each generation, the batch
views with the live counts that go with them. A handover starts the next
generation: it moves the live events into history, builds the views anew and
lets the live layer start empty behind the last event moved. Reports read the
newest finished generation, so they never see an event in both layers or in
none, and those under way keep what they read.

A handover first writes down how far it goes. One that was stopped halfway goes
as far again when it is repeated, and what the first try moved is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rasflow.operators.reports import report_record
from rasflow.plans import batch, serving
from rasflow.plans.history import log_events
from rasflow.plans.live import live_events, records
from rasflow.plans.speed import record_stream
from rasflow.schema import METRIC_SCHEMA
from rasflow.session import fresh_folder, use_utc
from rasflow.sources.history import ARCHIVE_LOAD, read_history, write_history
from rasflow.sources.store import ViewStore
from rasflow.streaming.speed import REPLAY_TRIGGER, STREAM_COUNTS, await_all, start_stream_counts

EVENTS = "history/events"
#: How far each handover goes, and the handovers that are finished.
PLANNED, FINISHED = "handovers/planned", "handovers/finished"
OFFSETS = "topic string, partition int, next_offset long"


def generation(spark: SparkSession, store: ViewStore) -> int:
    """The newest generation that is complete; 0 is the one that :func:`load_history` makes."""
    return spark.read.schema("generation int").parquet(store.path(FINISHED)).agg(F.max("generation")).first()[0]


def batch_layer(store: ViewStore, number: int) -> ViewStore:
    return store.layer(f"generation-{number}").layer("batch")


def live_layer(store: ViewStore, number: int) -> ViewStore:
    return store.layer(f"generation-{number}").layer("speed")


def rebuild_views(spark: SparkSession, store: ViewStore, number: int | None = None) -> None:
    """Replace the batch views of a generation, the newest if none is named, with those of all history."""
    number = generation(spark, store) if number is None else number
    batch.run_batch_views(spark, read_history(spark, store.path(EVENTS)), batch_layer(store, number))


def _finish(spark: SparkSession, store: ViewStore, number: int) -> None:
    """Complete a generation: its views, a live layer without counts, and the mark that makes it the newest."""
    rebuild_views(spark, store, number)
    live_layer(store, number).append_snapshot(spark.createDataFrame([], METRIC_SCHEMA), 0, STREAM_COUNTS)
    mark = spark.range(1).select(F.lit(True).alias("finished"))
    mark.write.mode("overwrite").parquet(store.path(f"{FINISHED}/generation={number}"))


def load_history(events: DataFrame, store: ViewStore) -> None:
    """Begin a new store with ``events`` as its history and a live layer that starts with the first record."""
    spark = events.sparkSession
    write_history(events, store.path(EVENTS), ARCHIVE_LOAD)
    spark.createDataFrame([], OFFSETS).write.mode("overwrite").parquet(store.path(f"{PLANNED}/generation=0"))
    _finish(spark, store, 0)


def handed_over(spark: SparkSession, store: ViewStore, number: int) -> DataFrame:
    """``topic, partition, next_offset``: where the live layer of a generation starts. Other partitions start at their beginning."""
    planned = spark.read.schema(f"{OFFSETS}, generation int").parquet(store.path(PLANNED))
    return planned.where(F.col("generation") <= number).groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset"))


def _behind(recs: DataFrame, starts: DataFrame) -> DataFrame:
    """The records that ``starts`` leaves to the live layer; it has one row for each bus partition."""
    placed = recs.join(F.broadcast(starts), ["topic", "partition"], "left")
    return placed.where(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))).select(*recs.columns)


def follow_live(recs: DataFrame, store: ViewStore, trigger: dict | None = None) -> StreamingQuery:
    """Keep the newest generation's live counts over the record stream ``recs``.

    Stop it before a handover and start it again after: it then counts what
    comes behind the events moved. Started again without one, it resumes.
    """
    number = generation(recs.sparkSession, store)
    layer = live_layer(store, number)
    rest = _behind(recs, handed_over(recs.sparkSession, store, number))
    return start_stream_counts(rest, layer, layer.path("checkpoints"), trigger)


def hand_over(recs: DataFrame, store: ViewStore) -> None:
    """Move the events of ``recs`` that are still with the live layer into history, and start the next generation.

    If it stops halfway, run it again: later records then wait for the next handover.
    """
    spark = recs.sparkSession
    before = generation(spark, store)
    number = before + 1
    waiting = _behind(recs, handed_over(spark, store, before))
    planned = spark.read.schema(f"{OFFSETS}, generation int").parquet(store.path(PLANNED))
    if planned.where(F.col("generation") == number).isEmpty():
        ends = waiting.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
        # One file, so that the plan is there as a whole or not at all.
        ends.coalesce(1).write.mode("overwrite").parquet(store.path(f"{PLANNED}/generation={number}"))
    ends = spark.read.schema(OFFSETS).parquet(store.path(f"{PLANNED}/generation={number}"))
    moved = waiting.join(F.broadcast(ends), ["topic", "partition"]).where("offset < next_offset")
    write_history(live_events(moved), store.path(EVENTS), f"live-{number}")
    _finish(spark, store, number)


def report(spark: SparkSession, store: ViewStore) -> DataFrame:
    """The exact report over both layers, from what the newest generation has stored."""
    number = generation(spark, store)
    hist = batch_layer(store, number)
    counts = serving.stored_counts(spark, hist, live_layer(store, number))
    return report_record(serving.exact_stacked(spark, hist, counts), resynch_field="total_resynch_counts")


def layer_cycle(spark: SparkSession, root: str, store: ViewStore | None = None) -> DataFrame:
    """The exact report before and after the live events of ``root`` join its history.

    Everything is kept in ``store``, a new shared folder if none is given. Both
    reports count every event once, so they differ only in what history alone
    answers: the earliest mount failure, FATAL events per node and messages.
    """
    use_utc(spark)
    store = store or ViewStore(fresh_folder(spark, "layers"))
    load_history(log_events(spark, root), store)
    await_all([follow_live(record_stream(spark, root), store, REPLAY_TRIGGER)])
    before = report(spark, store)
    hand_over(records(spark, root), store)
    await_all([follow_live(record_stream(spark, root), store, REPLAY_TRIGGER)])
    stage = lambda name, df: df.select(F.lit(name).alias("stage"), "*")
    return stage("before", before).unionByName(stage("after", report(spark, store)))
