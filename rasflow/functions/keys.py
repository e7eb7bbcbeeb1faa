"""Grouping keys derived from event fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def year_month(datetime: str = "datetime") -> Column:
    """Unpadded ``year-month`` of the event time, such as ``2005-6``; '' when NULL."""
    return F.concat_ws("-", F.year(datetime), F.month(datetime))


def date_month(date: str = "date") -> Column:
    """Zero-padded ``yyyy-MM`` taken from the written date, either separator."""
    return F.concat(F.substring(date, 1, 4), F.lit("-"), F.substring(date, 6, 2))


def with_year_month(logs: DataFrame) -> DataFrame:
    """Adds ``year_month``: the unpadded month of the event time."""
    return logs.withColumn("year_month", year_month())


def with_date_month(logs: DataFrame) -> DataFrame:
    """Adds ``year_month``: the zero-padded month of the written date."""
    return logs.withColumn("year_month", date_month())


def dashed_date(date: str = "date") -> Column:
    """The date text with '.' written as '-', so both spellings of a day agree."""
    return F.translate(F.col(date), ".", "-")
