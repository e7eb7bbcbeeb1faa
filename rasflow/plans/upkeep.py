"""History upkeep jobs, each a function of (spark, root): keep parsed history
as a typed table, quarantine and profile bad lines, and render events back
into log lines and bus payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rasflow.functions.parsing import parse_log_lines
from rasflow.functions.rendering import format_log_lines
from rasflow.operators import quality
from rasflow.plans.history import all_history_events, archive_events, log_events
from rasflow.schema import EVENT_COLUMNS
from rasflow.session import fresh_folder, use_utc
from rasflow.sources.history import read_history, write_history
from rasflow.sources.records import publish_log_lines as publish_lines
from rasflow.sources.tables import read_table
from rasflow.sources.text import append_log_text


def archive_history(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The archive plus every newly parsed log line, kept as one typed table.

    A rerun with the same ``path`` replaces these events and keeps live events
    that were folded in since; without a path they go to a new shared folder.
    """
    path = path or f"{fresh_folder(spark, 'history')}/events"
    write_history(all_history_events(spark, root), path)
    return read_history(spark, path)


def history_partition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events per month of the stored history after a rerun, to see that reruns replace and late lines land in their month."""
    path = f"{fresh_folder(spark, 'history')}/events"
    archive_history(spark, root, path)
    month = F.coalesce(F.concat_ws("-", F.year("datetime"), F.month("datetime")), F.lit(""))
    return archive_history(spark, root, path).groupBy(month.alias("year_month")).agg(F.count(F.lit(1)).alias("n"))


def export_log_text(spark: SparkSession, root: str) -> DataFrame:
    """Archive events rendered as log lines and appended to a text log folder."""
    lines = format_log_lines(archive_events(spark, root))
    append_log_text(lines, f"{fresh_folder(spark, 'export')}/log")
    return lines


def publish_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Archive events as keyless JSON-quoted payloads, landed for the live topic."""
    lines = format_log_lines(archive_events(spark, root))
    path = f"{fresh_folder(spark, 'publish')}/ras-live"
    return publish_lines(lines, sink="parquet", path=path)


def parsed_lines(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return parse_log_lines(read_table(spark, root, "log_lines"), keep=("value",))


def quarantine(parsed: DataFrame, good_path: str, bad_path: str) -> None:
    """Write complete events and malformed lines to separate tables."""
    bad = quality.malformed_lines(parsed)
    bad.write.mode("overwrite").parquet(bad_path)
    good = parsed.where(F.size(quality.null_fields()) == 0).select(*EVENT_COLUMNS)
    write_history(good, good_path)


def malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """History lines that do not parse into a complete event, in a table of their own."""
    folder = fresh_folder(spark, "quarantine")
    quarantine(parsed_lines(spark, root), f"{folder}/events", f"{folder}/malformed")
    return spark.read.parquet(f"{folder}/malformed")


def parse_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """How many parsed history events have a NULL in each column."""
    return quality.null_profile(log_events(spark, root))


def date_datetime_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Events whose date text and event time name different days."""
    return quality.date_datetime_mismatch(log_events(spark, root))


def duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """History lines that occur more than once."""
    use_utc(spark)
    return quality.duplicate_lines(read_table(spark, root, "log_lines"))
