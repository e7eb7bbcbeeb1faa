"""Data-quality checks over log lines, events and live records.

None of these corrects anything: they name what is odd so that it can be
traced, and leave the analyses to count the data as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rasflow.schema import EVENT_COLUMNS

# Fields whose NULL means a line did not parse into a complete event.
REQUIRED_FIELDS = ("timestamp", "date", "node", "datetime", "message_type", "system_component", "level")

DOTTED_DAY = r"^[0-9]{4}\.[0-9]{2}\.[0-9]{2}\z"
DASHED_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def null_fields(fields=REQUIRED_FIELDS):
    """The names of the listed columns that are NULL, in column order."""
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in fields])
    return F.filter(names, lambda x: x.isNotNull())


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Lines whose event lacks a required field, with the NULL fields named.

    ``parsed`` carries the raw ``value`` beside the event columns.
    """
    return parsed.select("value", null_fields().alias("bad_fields")).where(F.size("bad_fields") > 0)


def null_profile(events: DataFrame) -> DataFrame:
    """NULLs per event column, with the event total on every row.

    One aggregation pass; the nine counts are then turned into rows.
    """
    counts = events.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in EVENT_COLUMNS],
    )
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(c).alias("null_count")) for c in EVENT_COLUMNS]
    )
    return counts.select(F.inline(pairs), "total")


def named_day(date: str = "date"):
    """The calendar day a ``yyyy.MM.dd`` or ``yyyy-MM-dd`` text names, else NULL."""
    text = F.col(date)
    shaped = text.rlike(DOTTED_DAY) | text.rlike(DASHED_DAY)
    return F.when(shaped, F.try_to_date(F.translate(text, ".", "-"), "yyyy-MM-dd"))


def date_datetime_mismatch(events: DataFrame) -> DataFrame:
    """Events whose date text names another day than their event time, per pair."""
    day = named_day()
    clock_day = F.to_date("datetime")
    return (
        events.where(F.col("datetime").isNotNull() & day.isNotNull() & (day != clock_day))
        .groupBy("date", clock_day.alias("datetime_day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def duplicate_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Exact line texts that occur more than once, with their number of copies."""
    return (
        lines.groupBy(column)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def duplicate_records(records: DataFrame) -> DataFrame:
    """Payloads delivered more than once, with the position of the first copy.

    The first copy has the earliest producer time, ties by partition and
    offset. Each payload is reduced map-side to its earliest copy, so even
    a payload repeated millions of times moves only a few rows.
    """
    first = F.min(F.struct("timestamp", "partition", "offset"))
    return (
        records.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("copies"), first.alias("first"))
        .where(F.col("copies") >= 2)
        .select(
            "value",
            "copies",
            F.col("first.partition").alias("first_partition"),
            F.col("first.offset").alias("first_offset"),
        )
    )


def _lateness() -> Column:
    """Send time minus event time in seconds. Epochs may lie anywhere in 64 bits; decimals hold their difference exactly."""
    return F.col("timestamp").cast("decimal(20,0)") - F.unix_seconds("datetime").cast("decimal(20,0)")


def late_event_share(events: DataFrame) -> DataFrame:
    """Per hour of send time, the share of events over one, six and twenty-four hours late.

    It tells how long a watermark must wait for a time-windowed live view.
    """
    sent = F.floor(F.col("timestamp").cast("decimal(20,0)") / F.lit(3600).cast("decimal(4,0)")).cast("bigint")
    shares = [F.avg((F.col("late") > 3600 * h).cast("double")).alias(f"over_{h}h") for h in (1, 6, 24)]
    return (
        events.where(F.col("timestamp").isNotNull() & F.col("datetime").isNotNull())
        .select(sent.alias("sent_hour"), _lateness().alias("late"))
        .groupBy("sent_hour")
        .agg(F.count(F.lit(1)).alias("events"), *shares)
    )


def lateness_profile(events: DataFrame) -> DataFrame:
    """Events per whole hour of lateness: send time minus event time.

    Negative hours are events stamped ahead of their send time; the hour
    is rounded down, so -1 covers the hour before the send time.
    """
    hours = F.floor(_lateness() / F.lit(3600).cast("decimal(4,0)"))
    return (
        events.where(F.col("timestamp").isNotNull() & F.col("datetime").isNotNull())
        .select(hours.cast("bigint").alias("lateness_hours"))
        .where(F.col("lateness_hours").isNotNull())
        .groupBy("lateness_hours")
        .agg(F.count(F.lit(1)).alias("n"))
    )
