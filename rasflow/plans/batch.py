"""The batch layer: all eight views from one scan of history.

One pass computes every uncut count (:mod:`rasflow.operators.counts`). The
counts are written to the store, which cuts the lineage back to the raw
log, and the eight views are ranked from them and written in one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rasflow.functions.parsing import parse_log_lines
from rasflow.operators.counts import (
    COUNTS_SCHEMA,
    EARLIEST_MATCH,
    FATAL_NODE_COUNT,
    LEVEL_COUNT,
    MESSAGE_COUNT,
    history_counts,
)
from rasflow.schema import (
    APP_BUSY_NUM,
    DATE_COUNT,
    EARLIEST_FATAL_KERNEL_DATE,
    ERRORS_COUNT,
    FATAL_ERROR_COUNTS,
    FATAL_NODE_FREQUENCY,
    LEVEL_FREQUENCY,
    MESSAGE_CONTENT_FREQUENCY,
    RESYNCH_COUNT,
    SMALLEST_APPBUSY_NODE,
    STACKED_VIEW_SCHEMA,
    TOP5_DATES,
    TOTAL_RESYNCH_COUNTS,
)
from rasflow.sources.store import ViewStore
from rasflow.sources.text import read_log_text

COUNTS_VIEW = "counts"

# The stacked views as stored: the partition column last.
STORED_VIEWS_SCHEMA = T.StructType(
    [f for f in STACKED_VIEW_SCHEMA.fields if f.name != "view"] + [T.StructField("view", T.StringType())]
)


def _metric(counts: DataFrame, metric: str) -> DataFrame:
    return counts.where(F.col("metric") == metric)


def _positioned(df: DataFrame, *order: Column) -> DataFrame:
    """Number rows 1, 2, ... in ``order``; for frames already cut to a few rows."""
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def views_from_counts(counts: DataFrame) -> dict[str, DataFrame]:
    """The eight batch views, each in its own schema plus ``position``.

    Every top-k is cut with a sort and limit first, so only the kept rows
    are numbered.
    """
    by_count = (F.desc("n"), F.asc_nulls_first("key"))
    errors = _metric(counts, ERRORS_COUNT).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("errors_count")
    )
    resynch = _positioned(_metric(counts, RESYNCH_COUNT), F.asc("key"))
    dates = _positioned(_metric(counts, DATE_COUNT).orderBy(*by_count).limit(5), *by_count)
    busy_order = (F.asc("n"), F.asc_nulls_first("key"))
    busy = _positioned(_metric(counts, APP_BUSY_NUM).orderBy(*busy_order).limit(1), *busy_order)
    earliest = (
        _metric(counts, EARLIEST_MATCH)
        .agg(F.count(F.lit(1)).alias("rows"), F.max(F.when(~F.col("at_missing"), F.col("at"))).alias("datetime"))
        .where(F.col("rows") > 0)
        .select("datetime")
    )
    levels = _positioned(_metric(counts, LEVEL_COUNT), *by_count)
    fatal_nodes = _positioned(_metric(counts, FATAL_NODE_COUNT).orderBy(*by_count).limit(20), *by_count)
    messages = _positioned(_metric(counts, MESSAGE_COUNT).orderBy(*by_count).limit(20), *by_count)
    return {
        FATAL_ERROR_COUNTS: errors.withColumn("position", F.lit(1)),
        TOTAL_RESYNCH_COUNTS: resynch.select(
            F.col("key").alias("year_month"), F.col("n").alias("total_resynch_counts"), "position"
        ),
        TOP5_DATES: dates.select(F.col("key").alias("date"), F.col("n").alias("count"), "position"),
        SMALLEST_APPBUSY_NODE: busy.select(
            F.col("key").alias("node"), F.col("n").alias("app_busy_num"), "position"
        ),
        EARLIEST_FATAL_KERNEL_DATE: earliest.withColumn("position", F.lit(1)),
        LEVEL_FREQUENCY: levels.select(F.col("key").alias("level"), F.col("n").alias("count"), "position"),
        FATAL_NODE_FREQUENCY: fatal_nodes.select(
            F.col("key").alias("node"), F.col("n").alias("count"), "position"
        ),
        MESSAGE_CONTENT_FREQUENCY: messages.select(
            F.col("key").alias("message_content"), F.col("n").alias("count"), "position"
        ),
    }


# The text key of each view's rows, as used by the stacked layout.
VIEW_ITEM = {
    FATAL_ERROR_COUNTS: None,
    TOTAL_RESYNCH_COUNTS: "year_month",
    TOP5_DATES: "date",
    SMALLEST_APPBUSY_NODE: "node",
    EARLIEST_FATAL_KERNEL_DATE: None,
    LEVEL_FREQUENCY: "level",
    FATAL_NODE_FREQUENCY: "node",
    MESSAGE_CONTENT_FREQUENCY: "message_content",
}

VIEW_COUNT = {
    FATAL_ERROR_COUNTS: "errors_count",
    TOTAL_RESYNCH_COUNTS: "total_resynch_counts",
    TOP5_DATES: "count",
    SMALLEST_APPBUSY_NODE: "app_busy_num",
    EARLIEST_FATAL_KERNEL_DATE: None,
    LEVEL_FREQUENCY: "count",
    FATAL_NODE_FREQUENCY: "count",
    MESSAGE_CONTENT_FREQUENCY: "count",
}


def stack_view(df: DataFrame, name: str) -> DataFrame:
    """One view's rows in the stacked ``view, position, item, n, at`` layout."""
    item, count = VIEW_ITEM[name], VIEW_COUNT[name]
    return df.select(
        F.lit(name).alias("view"),
        F.col("position").cast("int").alias("position"),
        (F.col(item) if item else F.lit(None)).cast("string").alias("item"),
        (F.col(count) if count else F.lit(None)).cast("bigint").alias("n"),
        (F.col("datetime") if name == EARLIEST_FATAL_KERNEL_DATE else F.lit(None))
        .cast("timestamp")
        .alias("at"),
    )


def stack_views(views: dict[str, DataFrame]) -> DataFrame:
    stacked = [stack_view(views[name], name) for name in views]
    out = stacked[0]
    for df in stacked[1:]:
        out = out.unionByName(df)
    return out


VIEWS_TABLE = "views"


def run_batch_views(spark: SparkSession, events: DataFrame, store: ViewStore) -> DataFrame:
    """Replace the eight batch views (and the uncut counts) in ``store``.

    The views are written in one job as one table partitioned by view name,
    so each view is its own folder (``views/view=<name>``) and a rerun
    replaces every one of them. Returns the stored views, stacked.
    """
    # One folder for each metric, so that a view reads only its own counts.
    store.write_view(history_counts(events), COUNTS_VIEW, partition_by=("metric",))
    counts = read_counts(spark, store)
    # Every view ends in an aggregate, a top-k or a window, so the counts
    # are scanned in parallel stages and only the few view rows meet in the
    # single writing task.
    (
        stack_views(views_from_counts(counts))
        .coalesce(1)
        .write.format(store.format)
        .options(**store.options)
        .mode("overwrite")
        .partitionBy("view")
        .save(store.path(VIEWS_TABLE))
    )
    return read_stacked_views(spark, store)


def run_batch_views_from_log(spark: SparkSession, path: str, store: ViewStore) -> DataFrame:
    """The batch job over a text log: read its lines, parse once, replace the views."""
    return run_batch_views(spark, parse_log_lines(read_log_text(spark, path)), store)


def read_stacked_views(spark: SparkSession, store: ViewStore) -> DataFrame:
    """All stored batch views in the stacked ``view, position, item, n, at`` layout."""
    stored = store.read_view(spark, VIEWS_TABLE, STORED_VIEWS_SCHEMA)
    return stored.select(*STACKED_VIEW_SCHEMA.fieldNames())


def read_batch_view(spark: SparkSession, store: ViewStore, name: str) -> DataFrame:
    """One stored batch view in its own columns, plus ``position``."""
    rows = read_stacked_views(spark, store).where(F.col("view") == name)
    item, count = VIEW_ITEM[name], VIEW_COUNT[name]
    cols = [F.col("position")]
    if item:
        cols.append(F.col("item").alias(item))
    if count:
        cols.append(F.col("n").alias(count))
    if name == EARLIEST_FATAL_KERNEL_DATE:
        cols.append(F.col("at").alias("datetime"))
    return rows.select(*cols)


def read_counts(spark: SparkSession, store: ViewStore) -> DataFrame:
    return store.read_view(spark, COUNTS_VIEW, COUNTS_SCHEMA)
