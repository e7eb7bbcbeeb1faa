"""The fixed operational questions, as functions from events to results.

Every function takes an event frame (batch or streaming) and returns a
lazily planned frame. Ranked answers sort by their count and then by key
ascending (NULL first), so ties always resolve the same way; a top-k is a
sort with a limit, which Spark plans as a per-partition top-k followed by
one small merge rather than a full sort.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rasflow.functions.keys import date_month, year_month
from rasflow.functions.predicates import (
    BUSY,
    LUSTRE_MOUNT_FAILED,
    MAJOR_INTERNAL_ERROR,
    RESYNCH_STATE,
    date_in_months,
    has_component,
    has_level,
    in_months,
    message_contains,
)


def fatal_error_count(
    events: DataFrame, months: Iterable[int] = (10, 11), text: str = MAJOR_INTERNAL_ERROR
) -> DataFrame:
    """FATAL events in those months (of event time, any year) reporting the text.

    Always one row; 0 when nothing matches.
    """
    return events.where(has_level("FATAL") & in_months(months) & message_contains(text)).agg(
        F.count(F.lit(1)).alias("errors_count")
    )


def resynch_by_month(events: DataFrame, text: str = RESYNCH_STATE) -> DataFrame:
    """Matching events per unpadded event month; months without a match show 0.

    The filter sits inside the count, not before the grouping, so that every
    month with events keeps its row. Ordered by the key as text.
    """
    return (
        events.groupBy(year_month().alias("year_month"))
        .agg(F.count_if(message_contains(text)).alias("total_resynch_counts"))
        .orderBy("year_month")
    )


def date_counts(events: DataFrame) -> DataFrame:
    """Events per raw date text, uncut."""
    return events.groupBy("date").agg(F.count(F.lit(1)).alias("count"))


def top_dates(events: DataFrame, k: int = 5) -> DataFrame:
    """The k raw date values with the most events."""
    return date_counts(events).orderBy(F.desc("count"), F.asc_nulls_first("date")).limit(k)


def app_busy_counts(events: DataFrame, component: str = "APP", text: str = BUSY) -> DataFrame:
    """Application busy events per node, for nodes with at least one."""
    return (
        events.where(has_component(component) & message_contains(text))
        .groupBy("node")
        .agg(F.count(F.lit(1)).alias("app_busy_num"))
    )


def least_busy_node(events: DataFrame, k: int = 1) -> DataFrame:
    """The node with the fewest application busy events, among nodes with any."""
    return (
        app_busy_counts(events)
        .orderBy(F.asc("app_busy_num"), F.asc_nulls_first("node"))
        .limit(k)
    )


def earliest_occurrence(events: DataFrame, text: str = LUSTRE_MOUNT_FAILED) -> DataFrame:
    """The earliest event time of a message containing the text.

    No level or component filter applies. A matching event without a time
    sorts first, so its NULL is the answer; no row when nothing matches.
    """
    return (
        events.where(message_contains(text))
        .select("datetime")
        .orderBy(F.asc_nulls_first("datetime"))
        .limit(1)
    )


def level_frequency(events: DataFrame) -> DataFrame:
    """Events per level text, most frequent first, all levels."""
    return (
        events.groupBy("level")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_first("level"))
    )


def top_fatal_nodes(events: DataFrame, k: int = 20) -> DataFrame:
    """The k nodes with the most FATAL events."""
    return (
        events.where(has_level("FATAL"))
        .groupBy("node")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_first("node"))
        .limit(k)
    )


def top_messages(events: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent exact message texts, at any level."""
    return (
        events.groupBy("message_content")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_first("message_content"))
        .limit(k)
    )


def fatal_error_count_by_date(
    events: DataFrame, months: Iterable[int] = (10, 11), text: str = MAJOR_INTERNAL_ERROR
) -> DataFrame:
    """The fatal error count with the month read from the date text.

    Lines too short to carry a level never match. Unlike
    :func:`fatal_error_count`, a zero count gives no row.
    """
    return (
        events.where(has_level("FATAL") & date_in_months(months) & message_contains(text))
        .agg(F.count(F.lit(1)).alias("errors_count"))
        .where(F.col("errors_count") > 0)
    )


def resynch_by_date_month(events: DataFrame, text: str = RESYNCH_STATE) -> DataFrame:
    """Matching lines per zero-padded month of the date text; only months with matches."""
    return (
        events.where(message_contains(text))
        .groupBy(date_month().alias("year_month"))
        .agg(F.count(F.lit(1)).alias("total_resynch_counts"))
        .orderBy("year_month")
    )
