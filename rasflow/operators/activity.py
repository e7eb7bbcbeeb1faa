"""Activity profiles of the event log: alert flags and per-node bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BURST_WINDOW = "30 minutes"
BURST_THRESHOLD = 10


def alert_flag_frequency(events: DataFrame) -> DataFrame:
    """Events per alert flag (``-`` for none), most frequent first."""
    return (
        events.groupBy("flag")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_first("flag"))
    )


def component_level_counts(events: DataFrame) -> DataFrame:
    """Events per system component and severity level, both as written; NULL is a value of its own."""
    return events.groupBy("system_component", "level").agg(F.count(F.lit(1)).alias("count"))


def node_bursts(events: DataFrame, window: str = BURST_WINDOW, threshold: int = BURST_THRESHOLD) -> DataFrame:
    """Half-hour windows of event time in which one node logged at least ``threshold`` events.

    Windows are tumbling and aligned to the epoch, so each event falls in
    exactly one; counts per (node, window) are combined map-side, so a node
    that writes a tenth of the log does not load one task. Events without a
    time are left out.
    """
    return (
        events.where(F.col("datetime").isNotNull())
        .groupBy("node", F.window("datetime", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= threshold)
        .select("node", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n")
    )
