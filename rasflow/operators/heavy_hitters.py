"""Approximate top-k with a stated error bound, for keys too many to count exactly.

Spark's ``approx_top_k`` sketches keep counts for a bounded number of keys.
With room for ``tracked`` keys the sketch has a table of the next power of two
from 4/3 of that, and every count is off by at most 3.5 rows in that many.
Sketches are combined in two steps, so no task receives those of all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys that a sketch tracks; its table of 8,192 keeps each count within 0.0005 of all rows.
TRACKED = 6144
#: Tasks among which the first combining step is shared out.
LANES = 200


def frequent_items(df: DataFrame, key: str, tracked: int = TRACKED) -> DataFrame:
    """Estimated counts of the frequent values of ``key``, null included: ``key, count``."""
    lanes = df.select(F.col(key).alias("item"), (F.spark_partition_id() % LANES).alias("lane"))
    sketches = lanes.groupBy("lane").agg(F.expr(f"approx_top_k_accumulate(item, {tracked})").alias("sketch"))
    combined = sketches.agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"))
    items = combined.select(F.expr(f"inline(approx_top_k_estimate(sketch, {tracked}))"))
    return items.select(F.col("item").alias(key), F.col("count").cast("bigint").alias("count"))


def approx_top_k(df: DataFrame, key: str, k: int, tracked: int = TRACKED) -> DataFrame:
    """The k keys with the highest estimated counts, ties by key (NULL first)."""
    return frequent_items(df, key, tracked).orderBy(F.desc("count"), F.asc_nulls_first(key)).limit(k)
