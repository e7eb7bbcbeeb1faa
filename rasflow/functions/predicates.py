"""Event filters. All matching is exact and case-sensitive."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Phrases the fixed questions search for.
MAJOR_INTERNAL_ERROR = "major internal error"
RESYNCH_STATE = "re-synch state"
BUSY = "busy"
LUSTRE_MOUNT_FAILED = "Lustre mount FAILED"


def has_level(level: str = "FATAL") -> Column:
    return F.col("level") == F.lit(level)


def has_component(component: str = "APP") -> Column:
    return F.col("system_component") == F.lit(component)


def in_months(months: Iterable[int] = (10, 11)) -> Column:
    """Month of the event time, in any year."""
    return F.month("datetime").isin(*months)


def date_in_months(months: Iterable[int] = (10, 11)) -> Column:
    """Characters 6 and 7 of the date text, as the month of the written date."""
    return F.substring("date", 6, 2).isin(*[f"{m:02d}" for m in months])


def message_contains(text: str) -> Column:
    return F.col("message_content").contains(F.lit(text))


def is_fatal_internal_error(months: Iterable[int] = (10, 11), text: str = MAJOR_INTERNAL_ERROR) -> Column:
    """FATAL events in the given months whose message reports the text."""
    return has_level("FATAL") & in_months(months) & message_contains(text)


def is_app_busy(component: str = "APP", text: str = BUSY) -> Column:
    """Application busy events: component APP with ``busy`` in the message."""
    return has_component(component) & message_contains(text)


def matched(predicate: Column) -> Column:
    """A predicate as a plain true/false, NULL counting as false."""
    return F.coalesce(predicate, F.lit(False))
