"""Upkeep, quality and live-record jobs agree with their SQL statements."""

from __future__ import annotations

import json

import pytest

from log_rows import duckdb_rows, rows_of, same_bag
from rasflow.plans import live, live_sql, upkeep, upkeep_sql

CASES = [
    ("archive_history", upkeep.archive_history, upkeep_sql.ARCHIVE_HISTORY),
    ("export_log_text", upkeep.export_log_text, upkeep_sql.EXPORT_LOG_TEXT),
    ("malformed_lines", upkeep.malformed_lines, upkeep_sql.MALFORMED_LINES),
    ("parse_null_profile", upkeep.parse_null_profile, upkeep_sql.PARSE_NULL_PROFILE),
    ("date_datetime_mismatch", upkeep.date_datetime_mismatch, upkeep_sql.DATE_DATETIME_MISMATCH),
    ("duplicate_lines", upkeep.duplicate_lines, upkeep_sql.DUPLICATE_LINES),
    ("decode_stream_records", live.decode_stream_records, live_sql.DECODE_STREAM_RECORDS),
    ("parse_stream_records", live.parse_stream_records, live_sql.PARSE_STREAM_RECORDS),
    ("stream_duplicate_records", live.stream_duplicate_records, live_sql.STREAM_DUPLICATE_RECORDS),
    ("event_lateness_profile", live.event_lateness_profile, live_sql.EVENT_LATENESS_PROFILE),
    ("fold_live_into_history", live.fold_live_into_history, live_sql.FOLD_LIVE_INTO_HISTORY),
]


@pytest.mark.parametrize("scale", ["small_root", "odd_root"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_its_sql(request, spark, scale, name, job, sql):
    root = request.getfixturevalue(scale)
    assert same_bag(rows_of(job(spark, root)), duckdb_rows(root, sql))


@pytest.mark.parametrize("scale", ["small_root", "odd_root"])
def test_published_payloads_decode_to_exported_lines(request, spark, scale):
    root = request.getfixturevalue(scale)
    payloads = rows_of(upkeep.publish_log_lines(spark, root))
    lines = rows_of(upkeep.export_log_text(spark, root))
    assert all(key is None for key, _ in payloads)
    assert sorted(json.loads(value) for _, value in payloads) == sorted(v for (v,) in lines)
