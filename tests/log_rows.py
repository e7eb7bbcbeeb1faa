"""Rows of results and of DuckDB statements, in a form that can be compared."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("log_lines", "stream_records", "ras_events")


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    """Run a SQL statement in DuckDB over the tables in ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def normalized(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def same_bag(a, b) -> bool:
    key = lambda r: tuple((x is None, str(type(x)), str(x)) for x in r)
    return sorted(normalized(a), key=key) == sorted(normalized(b), key=key)
