"""The serving layer: reading snapshots and merging the two layers.

The first group reproduces the served figures, including their known
flaws: snapshots are cumulative, yet the error figure sums all of them;
the least busy node is the lowest row ever stored; merges compare or
concatenate lists that are already cut. The exact group adds batch and
live counts per key before ranking, and is the one to trust.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rasflow.functions.keys import dashed_date
from rasflow.schema import DATE_COUNT, ERRORS_COUNT


def snapshot_error_sum(snapshots: DataFrame) -> DataFrame:
    """Sum of ``errors_count`` over every stored snapshot; 0 with none.

    Cumulative snapshots 2, 3 and 5 give 10: the served figure overcounts.
    """
    return snapshots.agg(F.coalesce(F.sum("errors_count"), F.lit(0)).cast("bigint").alias("errors_count"))


def snapshot_resynch_avg(snapshots: DataFrame) -> DataFrame:
    """Mean stored monthly count per month, over the snapshots that hold the month."""
    return snapshots.groupBy("year_month").agg(
        F.avg("total_resynch_counts").cast("double").alias("average_resynch_count")
    )


def snapshot_top_dates(snapshots: DataFrame, k: int = 5) -> DataFrame:
    """Each stored date's highest count, then the top k."""
    return (
        snapshots.groupBy("date")
        .agg(F.max("count").alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_first("date"))
        .limit(k)
    )


def snapshot_least_busy_node(snapshots: DataFrame) -> DataFrame:
    """The lowest stored least-busy row of any snapshot, possibly out of date."""
    return (
        snapshots.orderBy(F.asc("app_busy_num"), F.asc_nulls_first("node"))
        .limit(1)
        .select("node", "app_busy_num")
    )


def merge_error_counts(batch: DataFrame, speed: DataFrame) -> DataFrame:
    """History's fatal error count plus the live snapshot sum; always one row."""
    both = batch.select("errors_count").unionByName(speed.select("errors_count"))
    return both.agg(F.coalesce(F.sum("errors_count"), F.lit(0)).cast("bigint").alias("errors_count"))


def merge_least_busy_node(batch: DataFrame, speed: DataFrame) -> DataFrame:
    """The live row only if strictly lower than history's; history wins ties."""
    both = batch.select("node", "app_busy_num", F.lit(0).alias("priority")).unionByName(
        speed.select("node", "app_busy_num", F.lit(1).alias("priority"))
    )
    return both.orderBy("app_busy_num", "priority").limit(1).select("node", "app_busy_num")


def merge_top_dates_ranked(batch: DataFrame, speed: DataFrame, k: int = 5) -> DataFrame:
    """:func:`merge_top_dates` with each kept row's 1-based ``position``."""
    both = speed.select("date", "count", F.lit(0).alias("priority")).unionByName(
        batch.select("date", "count", F.lit(1).alias("priority"))
    )
    order = (F.desc("count"), F.asc("priority"), F.asc_nulls_first("date"))
    kept = both.orderBy(*order).limit(k)
    return kept.select("date", "count", F.row_number().over(Window.orderBy(*order)).alias("position"))


def merge_top_dates(batch: DataFrame, speed: DataFrame, k: int = 5) -> DataFrame:
    """Live and history top lists concatenated and cut again, counts not added.

    Live rows come first among equal counts, so one day may appear twice,
    once in each spelling.
    """
    return merge_top_dates_ranked(batch, speed, k).select("date", "count")


def with_errors_row(counts: DataFrame) -> DataFrame:
    """A ``metric, key, n`` table whose fatal error count row exists, 0 if it was missing."""
    errors = counts.where(F.col("metric") == ERRORS_COUNT).agg(
        F.lit(ERRORS_COUNT).alias("metric"),
        F.lit(None).cast("string").alias("key"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"),
    )
    return counts.where(F.col("metric") != ERRORS_COUNT).unionByName(errors)


def latest_counts(changes: DataFrame) -> DataFrame:
    """Current live count per (metric, key) from the appended changed counts."""
    latest = changes.groupBy("metric", "key").agg(F.max_by("n", "epoch_id").cast("bigint").alias("n"))
    return with_errors_row(latest)


def merge_counts(batch: DataFrame, live: DataFrame) -> DataFrame:
    """Batch and live counts added per (metric, key), both date spellings as one."""

    def unify(df: DataFrame) -> DataFrame:
        key = F.when(F.col("metric") == DATE_COUNT, dashed_date("key")).otherwise(F.col("key"))
        return df.select("metric", key.alias("key"), "n")

    return (
        unify(batch)
        .unionByName(unify(live))
        .groupBy("metric", "key")
        .agg(F.sum("n").cast("bigint").alias("n"))
    )
