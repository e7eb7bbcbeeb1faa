"""Live warnings, rated by how often their kind came before failures, and what became of them.

Every micro-batch stores its warnings at once. It then adds the outcomes that
it settles: of its own warnings by any FATAL event so far, and of earlier
warnings by its own FATAL events. So it doesn't matter which of the two arrives
first. All tables are kept by epoch, and a retried epoch replaces itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rasflow.operators.failures import HOUR, message_pattern
from rasflow.sources.store import ViewStore
from rasflow.streaming.clean import is_counted, with_lines
from rasflow.streaming.speed import DEPLOYED_TRIGGER

RATED_WARNINGS = "rated_warnings"
FATAL_MOMENTS = "fatal_moments"
OUTCOMES = "warning_outcomes"
POSITION = ["partition", "offset"]
WARNINGS_SCHEMA = (
    T.StructType()
    .add("partition", "integer")
    .add("offset", "long")
    .add("node", "string")
    .add("datetime", "timestamp")
    .add("pattern", "string")
    .add("history_share", "double")
)
MOMENTS_SCHEMA = T.StructType().add("node", "string").add("datetime", "timestamp")
OUTCOMES_SCHEMA = T.StructType().add("partition", "integer").add("offset", "long").add("fatal_at", "timestamp")


def following_failures(warnings: DataFrame, moments: DataFrame) -> DataFrame:
    """``partition, offset, fatal_at``: the first of ``moments`` on a warning's node in the hour after it, where there is one.

    Warnings meet the distinct FATAL seconds of their own clock hour and the
    first one of the next hour: one row for each node and hour, and no pairs of events.
    """
    at = F.unix_seconds("datetime")
    fatal = moments.select("node", at.alias("at"), F.floor(at / HOUR).alias("hour"))
    none = F.lit(None).cast("long")
    own = F.struct(F.col("hour"), F.col("at"), none.alias("upcoming"))
    hour_before = F.struct((F.col("hour") - 1).alias("hour"), none.alias("at"), F.col("at").alias("upcoming"))
    hours = (
        fatal.select("node", F.inline(F.array(own, hour_before)))
        .groupBy("node", "hour")
        .agg(F.collect_set("at").alias("seconds"), F.min("upcoming").alias("upcoming"))
    )
    later = F.array_min(F.filter("seconds", lambda second: second > F.col("at")))
    first = F.coalesce(later, F.when(F.col("upcoming") <= F.col("at") + HOUR, F.col("upcoming")))
    return (
        warnings.select(*POSITION, "node", at.alias("at"), F.floor(at / HOUR).alias("hour"))
        .join(hours, ["node", "hour"])
        .select(*POSITION, F.timestamp_seconds(first).alias("fatal_at"))
        .where("fatal_at IS NOT NULL")
    )


class RiskWriter:
    """``foreachBatch`` sink: stores new warnings with their share, new FATAL moments, and the outcomes they settle."""

    def __init__(self, store: ViewStore, shares: DataFrame):
        self.store = store
        self.shares = shares.select(F.col("pattern").alias("known_pattern"), F.col("share").alias("history_share"))

    def __call__(self, events: DataFrame, epoch_id: int) -> None:
        spark = events.sparkSession
        events = events.persist()
        try:
            rated = events.where("NOT fatal").join(self.shares, F.col("pattern").eqNullSafe(F.col("known_pattern")), "left")
            self.store.append_snapshot(rated.select(*WARNINGS_SCHEMA.names), epoch_id, RATED_WARNINGS)
            moments = events.where("fatal").select("node", "datetime").distinct()
            self.store.append_snapshot(moments, epoch_id, FATAL_MOMENTS)
            spans = events.groupBy("fatal").agg(F.min("datetime").alias("first"), F.max("datetime").alias("last")).collect()
        finally:
            events.unpersist()
        span = {r.fatal: (r["first"], r["last"]) for r in spans}
        hour = F.expr("INTERVAL 1 HOUR")
        warnings = self.store.read_snapshots(spark, RATED_WARNINGS, WARNINGS_SCHEMA)
        moments = self.store.read_snapshots(spark, FATAL_MOMENTS, MOMENTS_SCHEMA)
        new, old = F.col("epoch_id") == epoch_id, F.col("epoch_id") < epoch_id
        settled = spark.createDataFrame([], OUTCOMES_SCHEMA)
        # Limits on the time keep files of other days from being read.
        if False in span:
            near = F.col("datetime").between(F.lit(span[False][0]), F.lit(span[False][1]) + hour)
            settled = settled.union(following_failures(warnings.where(new), moments.where((new | old) & near)))
        if True in span:
            near = F.col("datetime").between(F.lit(span[True][0]) - hour, F.lit(span[True][1]))
            settled = settled.union(following_failures(warnings.where(old & near), moments.where(new)))
        self.store.append_snapshot(settled, epoch_id, OUTCOMES)


def start_failure_risks(
    records: DataFrame, shares: DataFrame, store: ViewStore, checkpoint_root: str, trigger: dict | None = None
) -> StreamingQuery:
    """Rate the feed's warnings by ``shares`` (``pattern, share``) and follow them up; goes on where it was after a restart.

    Events without a node or time, or over 48 hours older than their record, are left out.
    """
    rows = with_lines(records).where(is_counted() & F.col("node").isNotNull())
    events = rows.select(
        *POSITION,
        "node",
        "datetime",
        message_pattern(F.col("message_content")).alias("pattern"),
        F.col("level").eqNullSafe("FATAL").alias("fatal"),
    )
    return (
        events.writeStream.foreachBatch(RiskWriter(store, shares))
        .option("checkpointLocation", f"{checkpoint_root}/{RATED_WARNINGS}")
        .trigger(**(trigger or DEPLOYED_TRIGGER))
        .start()
    )


def current_risks(spark: SparkSession, store: ViewStore) -> DataFrame:
    """Every warning so far with its share, and ``fatal_at``, the failure that followed within an hour, if any."""
    outcomes = store.read_snapshots(spark, OUTCOMES, OUTCOMES_SCHEMA)
    earliest = outcomes.groupBy(*POSITION).agg(F.min("fatal_at").alias("fatal_at"))
    warnings = store.read_snapshots(spark, RATED_WARNINGS, WARNINGS_SCHEMA).drop("epoch_id")
    return warnings.join(earliest, POSITION, "left")
