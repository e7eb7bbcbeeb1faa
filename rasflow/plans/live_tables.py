"""Jobs that keep live tables over the recorded records, each a function of (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rasflow.plans.failures import failure_precursors
from rasflow.plans.speed import record_stream, speed_store
from rasflow.schema import EVENT_SCHEMA
from rasflow.streaming.alerts import current_alerts, start_failure_alerts
from rasflow.streaming.clean import CLEAN_EVENTS, HOURLY_LEVELS, start_clean_events, start_hourly_levels
from rasflow.streaming.risk import current_risks, start_failure_risks
from rasflow.streaming.speed import REPLAY_TRIGGER, await_all

HOURLY_SCHEMA = T.StructType(
    [T.StructField("hour", T.TimestampType()), T.StructField("level", T.StringType()), T.StructField("count", T.LongType())]
)


def clean_live_events(spark: SparkSession, root: str) -> DataFrame:
    """Live events without producer retries and broken records."""
    store, checkpoints = speed_store(spark)
    await_all(start_clean_events(record_stream(spark, root), store, checkpoints, REPLAY_TRIGGER))
    return store.read_view(spark, CLEAN_EVENTS, EVENT_SCHEMA)


def live_hourly_levels(spark: SparkSession, root: str) -> DataFrame:
    """Live events per hour of event time and level, without those over two days late."""
    store, checkpoints = speed_store(spark)
    await_all(start_hourly_levels(record_stream(spark, root), store, checkpoints, REPLAY_TRIGGER))
    changes = store.read_snapshots(spark, HOURLY_LEVELS, HOURLY_SCHEMA)
    return changes.groupBy("hour", "level").agg(F.max_by("count", "epoch_id").alias("count"))


def live_failure_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert for each failure of a node in the live feed, cleared once the node has been quiet."""
    store, checkpoints = speed_store(spark)
    await_all([start_failure_alerts(record_stream(spark, root), store, checkpoints, REPLAY_TRIGGER)])
    return current_alerts(spark, store)


def live_failure_risk(spark: SparkSession, root: str) -> DataFrame:
    """Live warnings, rated by how often their kind preceded failures in history, and whether a failure followed."""
    store, checkpoints = speed_store(spark)
    store.write_view(failure_precursors(spark, root).select("pattern", "share"), "history_shares")
    shares = store.read_view(spark, "history_shares")
    await_all([start_failure_risks(record_stream(spark, root), shares, store, checkpoints, REPLAY_TRIGGER)])
    return current_risks(spark, store)
