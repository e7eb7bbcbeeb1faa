"""Batch jobs over the history tables, each a function of (spark, root).

``root`` is the folder holding the tables: ``log_lines`` (raw history text,
one row per line), ``ras_events`` (the typed archive of older history) and
``stream_records`` (the live log as the bus delivers it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rasflow.functions.parsing import parse_log_lines as parse_lines
from rasflow.functions.predicates import (
    BUSY,
    LUSTRE_MOUNT_FAILED,
    MAJOR_INTERNAL_ERROR,
    RESYNCH_STATE,
    has_level,
)
from rasflow.operators import analyses
from rasflow.operators.counts import live_metric_counts, running_counts
from rasflow.operators.heavy_hitters import approx_top_k
from rasflow.plans import batch
from rasflow.schema import EVENT_COLUMNS, METRIC_SCHEMA
from rasflow.session import fresh_folder, use_utc
from rasflow.sources.store import ViewStore
from rasflow.sources.tables import read_table

LOG_LINES = "log_lines"
RAS_EVENTS = "ras_events"
STREAM_RECORDS = "stream_records"
LIVE_COUNTS = "live_counts"


def log_events(spark: SparkSession, root: str, *must_contain: str) -> DataFrame:
    """History lines parsed into events, repeats kept.

    ``must_contain`` lists texts that every line a question can match is
    known to contain (a phrase its message must hold, a level or component
    it must equal); other lines are dropped on the raw text, before any
    parsing. With no texts every line is parsed.
    """
    use_utc(spark)
    lines = read_table(spark, root, LOG_LINES)
    for text in must_contain:
        lines = lines.where(F.col("value").contains(text))
    return parse_lines(lines)


def archive_events(spark: SparkSession, root: str) -> DataFrame:
    """The typed archive as stored."""
    use_utc(spark)
    return read_table(spark, root, RAS_EVENTS).select(*EVENT_COLUMNS)


def all_history_events(spark: SparkSession, root: str) -> DataFrame:
    """Bag union of the archive and the parsed log lines; nothing deduplicated."""
    return archive_events(spark, root).unionByName(log_events(spark, root))


def parse_log_lines(spark: SparkSession, root: str) -> DataFrame:
    return log_events(spark, root)


def fatal_error_count(spark: SparkSession, root: str) -> DataFrame:
    return analyses.fatal_error_count(log_events(spark, root, MAJOR_INTERNAL_ERROR, "FATAL"))


def resynch_by_month(spark: SparkSession, root: str) -> DataFrame:
    return analyses.resynch_by_month(log_events(spark, root))


def top_dates(spark: SparkSession, root: str) -> DataFrame:
    return analyses.top_dates(log_events(spark, root))


def least_busy_node(spark: SparkSession, root: str) -> DataFrame:
    return analyses.least_busy_node(log_events(spark, root, BUSY, "APP"))


def earliest_occurrence(spark: SparkSession, root: str) -> DataFrame:
    return analyses.earliest_occurrence(log_events(spark, root, LUSTRE_MOUNT_FAILED))


def level_frequency(spark: SparkSession, root: str) -> DataFrame:
    return analyses.level_frequency(log_events(spark, root))


def top_fatal_nodes(spark: SparkSession, root: str) -> DataFrame:
    return analyses.top_fatal_nodes(log_events(spark, root, "FATAL"))


def top_messages(spark: SparkSession, root: str) -> DataFrame:
    return analyses.top_messages(log_events(spark, root))


def fatal_error_count_by_date(spark: SparkSession, root: str) -> DataFrame:
    return analyses.fatal_error_count_by_date(log_events(spark, root, MAJOR_INTERNAL_ERROR, "FATAL"))


def resynch_by_date_month(spark: SparkSession, root: str) -> DataFrame:
    return analyses.resynch_by_date_month(log_events(spark, root, RESYNCH_STATE))


def batch_store(spark: SparkSession) -> ViewStore:
    """A new store in the shared folder for one run of the batch layer."""
    return ViewStore(fresh_folder(spark, "store")).layer("batch")


def batch_views(spark: SparkSession, root: str, hist: ViewStore | None = None) -> DataFrame:
    """Parse history once and replace the eight batch views; returns them stacked.

    They are kept in the store ``hist``, where reports find them and a rerun
    replaces them; without one, in a new store.
    """
    return batch.run_batch_views(spark, log_events(spark, root), hist or batch_store(spark))


def batch_views_from_log(spark: SparkSession, path: str, hist: ViewStore | None = None) -> DataFrame:
    """The batch views over a text log at ``path`` instead of a table."""
    use_utc(spark)
    return batch.run_batch_views_from_log(spark, path, hist or batch_store(spark))


def archive_views(spark: SparkSession, root: str, hist: ViewStore | None = None) -> DataFrame:
    """The eight views straight from the typed archive, with no text parsing."""
    return batch.run_batch_views(spark, archive_events(spark, root), hist or batch_store(spark))


def full_history_views(spark: SparkSession, root: str, hist: ViewStore | None = None) -> DataFrame:
    """The eight views over the archive and the parsed log lines together."""
    return batch.run_batch_views(spark, all_history_events(spark, root), hist or batch_store(spark))


def batch_counts(spark: SparkSession, root: str, hist: ViewStore | None = None) -> DataFrame:
    """Uncut counts of the four live metrics over history, as stored beside the batch views."""
    store = hist or batch_store(spark)
    store.write_view(running_counts(log_events(spark, root)), LIVE_COUNTS)
    return live_metric_counts(store.read_view(spark, LIVE_COUNTS, METRIC_SCHEMA))


def approx_top_fatal_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Top twenty FATAL nodes from bounded sketches; counts off by at most N/2000."""
    events = log_events(spark, root, "FATAL").where(has_level("FATAL"))
    return approx_top_k(events, "node", 20)


def approx_top_messages(spark: SparkSession, root: str) -> DataFrame:
    """Top twenty exact messages from bounded sketches; counts off by at most N/2000."""
    return approx_top_k(log_events(spark, root), "message_content", 20)


def approx_top_dates(spark: SparkSession, root: str) -> DataFrame:
    """Top five raw dates from bounded sketches; counts off by at most N/2000."""
    return approx_top_k(log_events(spark, root), "date", 5)
