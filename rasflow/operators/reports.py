"""Report records: seven results in one row, as the serving routes return them.

The results arrive stacked (``view, position, item, n, at``) and one
grouped pass folds them into the record, each list sorted by its position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rasflow.schema import (
    EARLIEST_FATAL_KERNEL_DATE,
    FATAL_ERROR_COUNTS,
    FATAL_NODE_FREQUENCY,
    MESSAGE_CONTENT_FREQUENCY,
    SMALLEST_APPBUSY_NODE,
    TOP5_DATES,
    TOTAL_RESYNCH_COUNTS,
)


def stacked(df: DataFrame, view: str, item: str | None, count: str | None, *order: Column) -> DataFrame:
    """Rows of one small result in the stacked layout, numbered in ``order``."""
    position = F.row_number().over(Window.orderBy(*order)) if order else F.lit(1)
    return df.select(
        F.lit(view).alias("view"),
        position.cast("int").alias("position"),
        (F.col(item) if item else F.lit(None)).cast("string").alias("item"),
        (F.col(count) if count else F.lit(None)).cast("bigint").alias("n"),
        F.lit(None).cast("timestamp").alias("at"),
    )


def _items(view: str, key: str, count: str, limit: int | None = None) -> Column:
    rows = F.collect_list(
        F.when(
            F.col("view") == view,
            F.struct("position", F.col("item").alias(key), F.col("n").alias(count)),
        )
    )
    ordered = F.transform(F.sort_array(rows), lambda r: F.struct(r[key].alias(key), r[count].alias(count)))
    return F.slice(ordered, 1, limit) if limit else ordered


def report_record(views: DataFrame, resynch_field: str = "average_resynch_counts") -> DataFrame:
    """One report row from stacked results; missing results give 0, NULL or []."""
    return views.agg(
        F.coalesce(F.max(F.when(F.col("view") == FATAL_ERROR_COUNTS, F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("errors_count"),
        _items(TOTAL_RESYNCH_COUNTS, "year_month", "total_resynch_counts").alias(resynch_field),
        _items(TOP5_DATES, "date", "count").alias("top5_dates"),
        _items(SMALLEST_APPBUSY_NODE, "node", "app_busy_num").alias("smallest_appbusy_node"),
        F.max(F.when(F.col("view") == EARLIEST_FATAL_KERNEL_DATE, F.col("at"))).alias("earliest_fatal_kernel_date"),
        _items(FATAL_NODE_FREQUENCY, "node", "count", 5).alias("fatal_node_frequency"),
        _items(MESSAGE_CONTENT_FREQUENCY, "message_content", "count", 5).alias("message_frequency"),
    )


def export_record(record: DataFrame, path: str) -> None:
    """Write the record as one JSON document, NULL fields kept."""
    doc = record.select(F.to_json(F.struct(*record.columns), {"ignoreNullFields": "false"}).alias("value"))
    doc.coalesce(1).write.mode("overwrite").text(path)
