"""Turn log lines and bus payloads into typed events.

A line is ``FLAG EPOCH DATE NODE DATETIME NODE TYPE COMPONENT LEVEL MESSAGE``,
split at single spaces (tabs are ordinary characters). Parsing never drops a
row and never raises: a field that is missing or does not read as its type
becomes NULL, and the message is ``''`` when absent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rasflow.schema import EVENT_COLUMNS

# Format of the DATETIME token: microsecond wall-clock time of the node.
DATETIME_PATTERN = "yyyy-MM-dd-HH.mm.ss.SSSSSS"
# The same shape as a regular expression; the parser alone also takes
# shorter fractions, which the log format does not allow.
DATETIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}\.[0-9]{2}\.[0-9]{2}\.[0-9]{6}\z"
# EPOCH token: decimal digits with an optional sign (range is checked by the cast).
EPOCH_SHAPE = r"^[+-]?[0-9]+\z"
# One whole JSON string literal: quotes around plain characters and valid escapes.
JSON_STRING_SHAPE = r'^"(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u[0-9A-Fa-f]{4}))*+"\z'

_TOKENS = "_tokens"


def _token(i: int) -> Column:
    return F.get(F.col(_TOKENS), i)


def event_columns() -> list[Column]:
    """The nine event columns, computed from a ``_tokens`` split column."""
    epoch = _token(1)
    clock = _token(4)
    return [
        _token(0).alias("flag"),
        F.when(epoch.rlike(EPOCH_SHAPE), epoch.try_cast("bigint")).alias("timestamp"),
        _token(2).alias("date"),
        _token(3).alias("node"),
        F.when(
            clock.rlike(DATETIME_SHAPE),
            F.date_trunc("second", F.try_to_timestamp(clock, F.lit(DATETIME_PATTERN))),
        ).alias("datetime"),
        _token(6).alias("message_type"),
        _token(7).alias("system_component"),
        _token(8).alias("level"),
        F.coalesce(_token(9), F.lit("")).alias("message_content"),
    ]


def parse_log_lines(lines: DataFrame, column: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Parse a table or stream of lines into the event columns.

    The line is split once, into at most ten parts: nine tokens and the
    untouched remainder, which is the message with its spacing kept.
    ``keep`` names input columns carried in front of the event columns.
    """
    kept = [F.col(c) for c in keep]
    split = lines.select(*kept, F.split(F.col(column), " ", 10).alias(_TOKENS))
    return split.select(*kept, *event_columns())


def decode_payload(value: Column, encoding: str = "raw") -> Column:
    """Turn payload bytes into a log line.

    ``raw`` reads the bytes as UTF-8, each invalid sequence becoming U+FFFD.
    ``json`` also removes the JSON string quoting some producers add: a text
    that is one whole JSON string literal is replaced by the decoded string;
    any other text, such as a payload cut inside its quotes, stays as it is.
    """
    text = F.make_valid_utf8(value.cast("string"))
    if encoding == "raw":
        return text
    if encoding != "json":
        raise ValueError(f"unknown payload encoding {encoding!r}")
    decoded = F.try_variant_get(F.try_parse_json(text), "$", "string")
    return F.when(text.rlike(JSON_STRING_SHAPE), F.coalesce(decoded, text)).otherwise(text)


def events_of(df: DataFrame) -> DataFrame:
    """Just the event columns of a frame that carries them."""
    return df.select(*EVENT_COLUMNS)
