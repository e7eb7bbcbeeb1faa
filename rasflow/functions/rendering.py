"""Render typed events back into log lines and bus payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rasflow.functions.parsing import DATETIME_PATTERN
from rasflow.schema import HEADER_COLUMNS


def log_line() -> Column:
    """The log line of an event, node repeated, message last.

    An empty message still follows a space, so such a line ends with one.
    """
    return F.concat_ws(
        " ",
        F.col("flag"),
        F.col("timestamp").cast("string"),
        F.col("date"),
        F.col("node"),
        F.date_format("datetime", DATETIME_PATTERN),
        F.col("node"),
        F.col("message_type"),
        F.col("system_component"),
        F.col("level"),
        F.col("message_content"),
    )


def complete_header() -> Column:
    """True when every header field is present, so a line can be written."""
    cond = F.lit(True)
    for name in HEADER_COLUMNS:
        cond = cond & F.col(name).isNotNull()
    return cond


def format_log_lines(events: DataFrame) -> DataFrame:
    """One line per event whose header is complete; other events give none."""
    return events.where(complete_header()).select(
        log_line().alias("value")
    )


def json_quote(text: Column) -> Column:
    """The text as one JSON string literal."""
    return F.to_json(text.cast("variant"))
