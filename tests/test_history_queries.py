"""Batch jobs over history agree with their SQL statements, on clean and dirty tables."""

from __future__ import annotations

import pytest

from log_rows import duckdb_rows, rows_of, same_bag
from rasflow.plans import activity, activity_sql, history, history_sql

CASES = [
    ("parse_log_lines", history.parse_log_lines, history_sql.PARSE_LOG_LINES, False),
    ("fatal_error_count", history.fatal_error_count, history_sql.FATAL_ERROR_COUNT, True),
    ("resynch_by_month", history.resynch_by_month, history_sql.RESYNCH_BY_MONTH, True),
    ("top_dates", history.top_dates, history_sql.TOP_DATES, True),
    ("least_busy_node", history.least_busy_node, history_sql.LEAST_BUSY_NODE, True),
    ("earliest_occurrence", history.earliest_occurrence, history_sql.EARLIEST_OCCURRENCE, True),
    ("level_frequency", history.level_frequency, history_sql.LEVEL_FREQUENCY, True),
    ("top_fatal_nodes", history.top_fatal_nodes, history_sql.TOP_FATAL_NODES, True),
    ("top_messages", history.top_messages, history_sql.TOP_MESSAGES, True),
    ("fatal_error_count_by_date", history.fatal_error_count_by_date, history_sql.FATAL_ERROR_COUNT_BY_DATE, True),
    ("resynch_by_date_month", history.resynch_by_date_month, history_sql.RESYNCH_BY_DATE_MONTH, True),
    ("batch_views", history.batch_views, history_sql.BATCH_VIEWS, False),
    ("archive_views", history.archive_views, history_sql.ARCHIVE_VIEWS, False),
    ("full_history_views", history.full_history_views, history_sql.FULL_HISTORY_VIEWS, False),
    ("batch_counts", history.batch_counts, history_sql.BATCH_COUNTS, False),
    ("alert_flag_frequency", activity.alert_flag_frequency, activity_sql.ALERT_FLAG_FREQUENCY, True),
    ("node_bursts", activity.node_bursts, activity_sql.NODE_BURSTS, False),
]


@pytest.mark.parametrize("scale", ["small_root", "odd_root"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_its_sql(request, spark, scale, name, job, sql, ordered):
    root = request.getfixturevalue(scale)
    got = rows_of(job(spark, root))
    want = duckdb_rows(root, sql)
    if ordered:
        assert got == [tuple(r) for r in rows_of_list(want)]
    else:
        assert same_bag(got, want)


def rows_of_list(rows):
    from log_rows import normalized

    return normalized(rows)
