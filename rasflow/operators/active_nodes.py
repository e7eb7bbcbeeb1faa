"""Distinct nodes over any range of days, from one small sketch a day.

A day's sketch stands for the set of nodes heard from. Sketches can be united, so
new and late events only add a sketch of their own, and a range of days is
answered without its events. Estimates are within about 1 % (standard error).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rasflow.operators.intervals import aligned_blocks
from rasflow.sources.history import load_path

#: Two to this power is the number of registers of a sketch: 8 KB at most.
PRECISION = 14
RANGES = (1, 7, 30, 365)
SCHEMA = "day int, nodes binary, load string"


def add_active_nodes(events: DataFrame, path: str, load: str) -> None:
    """Add the nodes of ``events`` to their days' summaries at ``path``; the same ``load`` again replaces itself."""
    timed = events.where("node IS NOT NULL AND datetime IS NOT NULL")
    days = timed.groupBy(F.unix_date(F.to_date("datetime")).alias("day"))
    days.agg(F.hll_sketch_agg("node", PRECISION).alias("nodes")).write.mode("overwrite").parquet(load_path(path, load))


def daily_summaries(spark: SparkSession, path: str) -> DataFrame:
    """``day, nodes``: one sketch a day, whatever number of loads brought its events; days are counted from 1970."""
    return spark.read.schema(SCHEMA).parquet(path).groupBy("day").agg(F.hll_union_agg("nodes").alias("nodes"))


def active_nodes_by_range(summaries: DataFrame, ranges: Sequence[int] = RANGES) -> DataFrame:
    """For each day, the approximate number of nodes over the ranges of days that end with it: ``day, nodes_1d, ...``.

    Sketches are first united to blocks of 1, 2, 4, ... days. A range then takes
    a few blocks, where taking each of its days would move every sketch hundreds of times.
    """
    levels = F.sequence(F.lit(0), F.lit(max(ranges).bit_length()))
    blocks = (
        summaries.select("nodes", F.col("day").cast("long").alias("day"), F.explode(levels).alias("level"))
        .groupBy("level", F.expr("shiftright(day, level)").alias("block"))
        .agg(F.hll_union_agg("nodes").alias("nodes"))
    )
    asked = summaries.select(F.col("day").cast("long").alias("day"), F.explode(F.array(*map(F.lit, ranges))).alias("days"))
    tiles = (
        asked.withColumns({"from": F.col("day") - F.col("days") + 1, "to": F.col("day") + 1})
        .select("day", "days", F.inline(aligned_blocks("from", "to")))
        .join(blocks, ["level", "block"])
    )
    number = lambda days: F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("days") == days, F.col("nodes"))))
    counted = tiles.groupBy("day").agg(*(number(d).alias(f"nodes_{d}d") for d in ranges))
    return counted.withColumn("day", F.date_from_unix_date(F.col("day").cast("int")))
