"""Failures that several nodes share: outages of a midplane, and nodes that keep failing together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rasflow.operators.failures import DAY, SAME_FAILURE, failure_spans, timed_events

#: Failures of one time slot that one task compares with the slots around it.
SLOT_ROWS = 1_000


def midplane_outages(events: DataFrame) -> DataFrame:
    """Outages of each midplane: FATAL events on any of its nodes, each at most five minutes after the one before.

    A midplane is a node's name up to the second dash. Events are put in order
    within a day, and only what is left of a day meets in a midplane's own window.
    """
    fatal = timed_events(events).where("level = 'FATAL'").withColumn("midplane", F.substring_index("node", "-", 2))
    moments = fatal.groupBy("midplane", "node", "at").agg(F.count("*").alias("events"))

    def opens(order, last: str):
        return F.coalesce(F.col("at") - F.lag(last).over(order) > SAME_FAILURE, F.lit(True)).cast("long")

    in_day = Window.partitionBy("midplane", "day").orderBy("at")
    by_node = (
        moments.withColumn("day", F.floor(F.col("at") / DAY))
        .withColumn("opens", opens(in_day, "at"))
        .withColumn("part", F.sum("opens").over(in_day))
        .groupBy("midplane", "day", "part", "node")
        .agg(F.min("at").alias("at"), F.max("at").alias("last"), F.sum("events").alias("events"))
    )
    in_all = Window.partitionBy("midplane").orderBy("at")
    outages = (
        by_node.groupBy("midplane", "day", "part")
        .agg(F.min("at").alias("at"), F.max("last").alias("last"))
        .withColumn("opens", opens(in_all, "last"))
        .select("midplane", "day", "part", F.sum("opens").over(in_all).alias("outage"))
    )
    return (
        by_node.join(outages, ["midplane", "day", "part"])
        .groupBy("midplane", "outage")
        .agg(
            F.timestamp_seconds(F.min("at")).alias("started_at"),
            F.timestamp_seconds(F.max("last")).alias("ended_at"),
            F.count_distinct("node").alias("nodes"),
            F.sum("events").alias("fatal_events"),
            F.min(F.struct("at", "node"))["node"].alias("first_node"),
        )
        .drop("outage")
    )


def nodes_failing_together(events: DataFrame, least: int = 2, slot_rows: int = SLOT_ROWS) -> DataFrame:
    """Pairs of nodes with at least ``least`` failures that began at most five minutes apart, and the number due to chance.

    Failures meet by five-minute slots, each with the slots around it. When much
    of the machine fails at once, its slot is dealt to as many tasks as it needs.
    Two nodes that each failed once can't have two failures in common and are
    never paired.
    """
    starts = failure_spans(timed_events(events).where("level = 'FATAL'").select("node", "at")).select("node", F.col("started").alias("at"))
    per_node = starts.groupBy("node").agg(F.count("*").alias("failures"))
    slotted = starts.join(per_node, "node").withColumn("slot", F.floor(F.col("at") / SAME_FAILURE))
    parts = slotted.groupBy("slot").agg(F.ceil(F.count("*") / slot_rows).alias("parts"))
    one = slotted.join(parts, "slot").select(
        "slot",
        F.pmod(F.xxhash64("node"), F.col("parts")).alias("part"),
        F.col("node").alias("node_a"),
        F.col("at").alias("at_a"),
        F.col("failures").alias("failures_a"),
    )
    around = slotted.withColumn("slot", F.explode(F.array(*(F.col("slot") + i for i in (-1, 0, 1)))))
    other = around.join(parts, "slot").select(
        "slot",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
        F.col("node").alias("node_b"),
        F.col("at").alias("at_b"),
        F.col("failures").alias("failures_b"),
    )
    joint = (F.col("node_a") < F.col("node_b")) & (F.abs(F.col("at_a") - F.col("at_b")) <= SAME_FAILURE)
    pairs = (
        one.join(other, ["slot", "part"])
        .where(joint & (F.col("failures_a") * F.col("failures_b") >= least))
        .groupBy("node_a", "node_b")
        .agg(F.count("*").alias("together"), F.first("failures_a").alias("failures_a"), F.first("failures_b").alias("failures_b"))
        .where(F.col("together") >= least)
    )
    seconds = starts.select(F.max("at") - F.min("at")).scalar()
    chance = F.col("failures_a") * F.col("failures_b") * (2.0 * SAME_FAILURE) / seconds
    return pairs.withColumn("expected", chance)
