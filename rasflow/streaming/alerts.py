"""One alert for each failure of a node in the live feed, as long as the node keeps failing.

A streaming query keeps the earliest send time of every FATAL line, so a
producer's retry is no new event. Whenever a micro-batch brings new ones, the
failures of their nodes are put together again and stored under its epoch.
An alert is there from the first event on. It is cleared when the feed, whatever
its records say, has moved on for five minutes without another event.
Nothing depends on the order in which records arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rasflow.operators.failures import SAME_FAILURE, failure_spans
from rasflow.sources.store import ViewStore
from rasflow.streaming.clean import is_broken, with_lines
from rasflow.streaming.speed import DEPLOYED_TRIGGER

FATAL_LINES = "fatal_lines"
FAILURE_ALERTS = "failure_alerts"
LINES_SCHEMA = (
    T.StructType().add("node", "string").add("line_digest", "string").add("sent_at", "timestamp").add("newest", "timestamp")
)
ALERTS_SCHEMA = (
    T.StructType().add("node", "string").add("started_at", "timestamp").add("last_at", "timestamp").add("fatal_events", "long")
)


def fatal_lines(records: DataFrame) -> DataFrame:
    """Each FATAL line's node and earliest send time, and the newest send time; all other records share a row of nulls."""
    fatal = ~is_broken() & (F.col("level") == "FATAL")
    rows = with_lines(records).select(
        F.when(fatal, F.col("node")).alias("node"), F.when(fatal, F.sha2("line", 256)).alias("line_digest"), "sent_at"
    )
    return rows.groupBy("node", "line_digest").agg(F.min("sent_at").alias("sent_at"), F.max("sent_at").alias("newest"))


class AlertWriter:
    """``foreachBatch`` sink: stores changed lines, then the failures of their nodes, both in place of an earlier try."""

    def __init__(self, store: ViewStore):
        self.store = store

    def __call__(self, changed: DataFrame, epoch_id: int) -> None:
        spark = changed.sparkSession
        self.store.append_snapshot(changed, epoch_id, FATAL_LINES)
        lines = self.store.read_snapshots(spark, FATAL_LINES, LINES_SCHEMA).where("line_digest IS NOT NULL")
        nodes = lines.where(F.col("epoch_id") == epoch_id).select("node").distinct()
        times = lines.join(nodes, "node", "left_semi").groupBy("node", "line_digest").agg(F.min("sent_at").alias("sent_at"))
        spans = failure_spans(times.select("node", (F.unix_micros("sent_at") / F.lit(1e6)).cast("decimal(20,6)").alias("at")))
        moment = lambda name: F.timestamp_micros((F.col(name) * 1_000_000).cast("long"))
        alerts = spans.select("node", moment("started").alias("started_at"), moment("last").alias("last_at"), F.col("events").alias("fatal_events"))
        self.store.append_snapshot(alerts, epoch_id, FAILURE_ALERTS)


def start_failure_alerts(
    records: DataFrame, store: ViewStore, checkpoint_root: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the alerts of the feed in ``store``; after a restart it goes on where it was."""
    return (
        fatal_lines(records)
        .writeStream.outputMode("update")
        .foreachBatch(AlertWriter(store))
        .option("checkpointLocation", f"{checkpoint_root}/{FAILURE_ALERTS}")
        .trigger(**(trigger or DEPLOYED_TRIGGER))
        .start()
    )


def current_alerts(spark: SparkSession, store: ViewStore) -> DataFrame:
    """``node, started_at, last_at, fatal_events, cleared``: every alert so far as it stands now."""
    newest = store.read_snapshots(spark, FATAL_LINES, LINES_SCHEMA).agg(F.max("newest")).scalar()
    alerts = store.read_snapshots(spark, FAILURE_ALERTS, ALERTS_SCHEMA)
    # A node's failures are stored together, so its latest epoch has them all.
    latest = alerts.groupBy("node").agg(F.max("epoch_id").alias("epoch_id"))
    quiet = newest > F.col("last_at") + F.expr(f"INTERVAL {SAME_FAILURE} SECONDS")
    return alerts.join(latest, ["node", "epoch_id"]).select(
        "node", "started_at", "last_at", "fatal_events", quiet.alias("cleared")
    )
