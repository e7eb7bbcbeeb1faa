"""Speed-layer and serving jobs agree with their SQL statements."""

from __future__ import annotations

import pytest

from log_rows import duckdb_rows, rows_of, same_bag
from rasflow.plans import serving, serving_sql, speed, speed_sql

CASES = [
    ("speed_views", speed.speed_views, speed_sql.SPEED_VIEWS),
    ("speed_views_overwrite", speed.speed_views_overwrite, speed_sql.SPEED_VIEWS_OVERWRITE),
    ("stream_fatal_error_count", speed.stream_fatal_error_count, speed_sql.STREAM_FATAL_ERROR_COUNT),
    ("stream_resynch_by_month", speed.stream_resynch_by_month, speed_sql.STREAM_RESYNCH_BY_MONTH),
    ("stream_top_dates", speed.stream_top_dates, speed_sql.STREAM_TOP_DATES),
    ("stream_least_busy_node", speed.stream_least_busy_node, speed_sql.STREAM_LEAST_BUSY_NODE),
    ("stream_counts", speed.stream_counts, speed_sql.STREAM_COUNTS),
    ("latest_counts", speed.latest_counts, speed_sql.LATEST_COUNTS),
    ("speed_snapshot_history", speed.speed_snapshot_history, speed_sql.SPEED_SNAPSHOT_HISTORY),
    ("snapshot_error_sum", serving.snapshot_error_sum, serving_sql.SNAPSHOT_ERROR_SUM),
    ("snapshot_resynch_avg", serving.snapshot_resynch_avg, serving_sql.SNAPSHOT_RESYNCH_AVG),
    ("snapshot_top_dates", serving.snapshot_top_dates, serving_sql.SNAPSHOT_TOP_DATES),
    ("snapshot_least_busy_node", serving.snapshot_least_busy_node, serving_sql.SNAPSHOT_LEAST_BUSY_NODE),
    ("merge_error_counts", serving.merge_error_counts, serving_sql.MERGE_ERROR_COUNTS),
    ("merge_least_busy_node", serving.merge_least_busy_node, serving_sql.MERGE_LEAST_BUSY_NODE),
    ("merge_top_dates", serving.merge_top_dates, serving_sql.MERGE_TOP_DATES),
    ("batch_report", serving.batch_report, serving_sql.BATCH_REPORT),
    ("realtime_report", serving.realtime_report, serving_sql.REALTIME_REPORT),
    ("merge_counts", serving.merge_counts, serving_sql.MERGE_COUNTS),
    ("realtime_report_exact", serving.realtime_report_exact, serving_sql.REALTIME_REPORT_EXACT),
]


@pytest.mark.parametrize("scale", ["small_root", "odd_root"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_its_sql(request, spark, scale, name, job, sql):
    root = request.getfixturevalue(scale)
    assert same_bag(rows_of(job(spark, root)), duckdb_rows(root, sql))


def test_deployed_replay_stores_one_snapshot_per_trigger(spark, small_root):
    rows = rows_of(speed.speed_views_as_deployed(spark, small_root))
    assert {r[1] for r in rows} == {0}
    assert same_bag([(r[0], r[2], r[3], r[4]) for r in rows], duckdb_rows(small_root, speed_sql.SPEED_VIEWS))
