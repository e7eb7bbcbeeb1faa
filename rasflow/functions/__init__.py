"""Column expressions: parsing, decoding, rendering, keys and predicates."""

from rasflow.functions.keys import date_month, year_month
from rasflow.functions.parsing import decode_payload, parse_log_lines
from rasflow.functions.predicates import (
    date_in_months,
    has_component,
    has_level,
    in_months,
    message_contains,
)
from rasflow.functions.rendering import format_log_lines, json_quote

__all__ = [
    "date_in_months",
    "date_month",
    "decode_payload",
    "format_log_lines",
    "has_component",
    "has_level",
    "in_months",
    "json_quote",
    "message_contains",
    "parse_log_lines",
    "year_month",
]
