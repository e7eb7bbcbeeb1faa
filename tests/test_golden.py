"""Hand-worked answers on tiny logs: the traps each analysis must keep."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from log_rows import rows_of
from rasflow.functions.parsing import parse_log_lines
from rasflow.operators import analyses, counts, serving
from rasflow.operators.snapshots import snapshot_history
from rasflow.plans import batch
from rasflow.schema import METRIC_SCHEMA

# A made-up nine-line log: case variants, a zero month, disagreeing date and
# time, fractional seconds, an alert flag and a busy message at every level.
NINE_LINES = [
    "- 1128124801 2005.10.01 N1 2005-10-01-00.00.01.999999 N1 RAS KERNEL FATAL major internal error",
    "- 1128124802 2005.09.30 N1 2005-10-01-00.00.02.000000 N1 RAS KERNEL FATAL major internal error",
    "- 1130803200 2005.11.01 N2 2005-11-01-00.00.00.000000 N2 RAS KERNEL FATAL Major Internal Error",
    "- 1117756800 2005.06.03 N2 2005-06-03-00.00.00.000000 N2 RAS KERNEL INFO re-synch state",
    "- 1128124803 2005.10.01 N2 2005-10-01-00.00.03.000000 N2 RAS KERNEL INFO re-synch state",
    "- 1117756801 2005.06.03 N3 2005-06-03-00.00.01.500000 N3 RAS APP INFO Lustre mount FAILED",
    "- 1128124804 2005.10.01 N3 2005-10-01-00.00.04.000000 N3 RAS KERNEL FATAL Lustre mount FAILED",
    "- 1130803201 2005.11.01 N2 2005-11-01-00.00.01.000000 N2 RAS APP ERROR resource busy",
    "APPBUSY 1130803202 2005.11.01 N1 2005-11-01-00.00.02.000000 N1 RAS APP ERROR disk full",
]


@pytest.fixture(scope="module")
def nine(spark):
    return parse_log_lines(spark.createDataFrame([(x,) for x in NINE_LINES], "value string"))


@pytest.fixture(scope="module")
def empty(spark):
    return parse_log_lines(spark.createDataFrame([], "value string"))


def test_analyses_on_nine_lines(nine):
    assert rows_of(analyses.fatal_error_count(nine)) == [(2,)]
    assert rows_of(analyses.resynch_by_month(nine)) == [("2005-10", 1), ("2005-11", 0), ("2005-6", 1)]
    assert rows_of(analyses.top_dates(nine)) == [
        ("2005.10.01", 3),
        ("2005.11.01", 3),
        ("2005.06.03", 2),
        ("2005.09.30", 1),
    ]
    assert rows_of(analyses.least_busy_node(nine)) == [("N2", 1)]
    assert rows_of(analyses.earliest_occurrence(nine)) == [(dt.datetime(2005, 6, 3, 0, 0, 1),)]
    assert rows_of(analyses.level_frequency(nine)) == [("FATAL", 4), ("INFO", 3), ("ERROR", 2)]
    assert rows_of(analyses.top_fatal_nodes(nine)) == [("N1", 2), ("N2", 1), ("N3", 1)]
    assert rows_of(analyses.top_messages(nine)) == [
        ("Lustre mount FAILED", 2),
        ("major internal error", 2),
        ("re-synch state", 2),
        ("Major Internal Error", 1),
        ("disk full", 1),
        ("resource busy", 1),
    ]
    assert rows_of(analyses.fatal_error_count_by_date(nine)) == [(1,)]
    assert rows_of(analyses.resynch_by_date_month(nine)) == [("2005-06", 1), ("2005-10", 1)]


def test_batch_views_from_counts_match_the_analyses(nine):
    views = batch.views_from_counts(counts.history_counts(nine))
    stacked = rows_of(batch.stack_views(views).orderBy("view", "position"))
    assert ("fatal_error_counts_10_11", 1, None, 2, None) in stacked
    assert ("earliest_fatal_kernel_date", 1, None, None, dt.datetime(2005, 6, 3, 0, 0, 1)) in stacked
    assert [r[2:4] for r in stacked if r[0] == "total_resynch_counts"] == [
        ("2005-10", 1),
        ("2005-11", 0),
        ("2005-6", 1),
    ]


def test_empty_input(empty):
    assert rows_of(analyses.fatal_error_count(empty)) == [(0,)]
    for op in (
        analyses.resynch_by_month,
        analyses.top_dates,
        analyses.least_busy_node,
        analyses.earliest_occurrence,
        analyses.level_frequency,
        analyses.top_fatal_nodes,
        analyses.top_messages,
        analyses.fatal_error_count_by_date,
        analyses.resynch_by_date_month,
    ):
        assert rows_of(op(empty)) == []
    views = rows_of(batch.stack_views(batch.views_from_counts(counts.history_counts(empty))))
    assert views == [("fatal_error_counts_10_11", 1, None, 0, None)]


def test_null_datetime_sorts_first(spark):
    lines = [
        "- 1 2005.10.01 N1 2005-10-01-00.00.01.000000 N1 RAS KERNEL FATAL Lustre mount FAILED",
        "- 1 2005.10.01 N1 bad N1 RAS KERNEL FATAL Lustre mount FAILED",
    ]
    events = parse_log_lines(spark.createDataFrame([(x,) for x in lines], "value string"))
    assert rows_of(analyses.earliest_occurrence(events)) == [(None,)]


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_snapshot_sum_overcounts(spark):
    snaps = frame(spark, [(2, 0), (3, 1), (5, 2)], "errors_count long, epoch_id long")
    assert rows_of(serving.snapshot_error_sum(snaps)) == [(10,)]
    hist = frame(spark, [(10,)], "errors_count long")
    assert rows_of(serving.merge_error_counts(hist, serving.snapshot_error_sum(snaps))) == [(20,)]
    none = frame(spark, [], "errors_count long, epoch_id long")
    assert rows_of(serving.snapshot_error_sum(none)) == [(0,)]
    assert rows_of(serving.merge_error_counts(hist, serving.snapshot_error_sum(none))) == [(10,)]


def test_snapshot_monthly_mean(spark):
    snaps = frame(spark, [("2005-10", 1, 0), ("2005-10", 2, 1)], "year_month string, total_resynch_counts long, epoch_id long")
    assert rows_of(serving.snapshot_resynch_avg(snaps)) == [("2005-10", 1.5)]


def test_stale_minimum_and_ties(spark):
    # Epoch 0 adds N1 once; epoch 1 adds N1 four times and N2 three times.
    rows = [("N1", 0)] + [("N1", 1)] * 4 + [("N2", 1)] * 3
    events = frame(spark, rows, "node string, epoch_id long").select(
        F.lit("-").alias("flag"),
        F.lit(1).cast("long").alias("timestamp"),
        F.lit("2005.10.01").alias("date"),
        "node",
        F.lit(None).cast("timestamp").alias("datetime"),
        F.lit("RAS").alias("message_type"),
        F.lit("APP").alias("system_component"),
        F.lit("INFO").alias("level"),
        F.lit("busy").alias("message_content"),
        "epoch_id",
    )
    least = snapshot_history(events)["smallest_appbusy_node"]
    assert sorted(rows_of(least), key=lambda r: r[2]) == [("N1", 1, 0), ("N2", 3, 1)]
    stale = serving.snapshot_least_busy_node(least)
    assert rows_of(stale) == [("N1", 1)]
    hist = frame(spark, [("N1", 2)], "node string, app_busy_num long")
    assert rows_of(serving.merge_least_busy_node(hist, stale)) == [("N1", 1)]
    tied_hist = frame(spark, [("N2", 2)], "node string, app_busy_num long")
    tied_live = frame(spark, [("N1", 2)], "node string, app_busy_num long")
    assert rows_of(serving.merge_least_busy_node(tied_hist, tied_live)) == [("N2", 2)]
    no_hist = frame(spark, [], "node string, app_busy_num long")
    assert rows_of(serving.merge_least_busy_node(no_hist, tied_live)) == [("N1", 2)]


def test_exact_merge(spark):
    hist = frame(
        spark,
        [
            ("errors_count", None, 10),
            ("app_busy_num", "N1", 2),
            ("app_busy_num", "N2", 6),
            ("app_busy_num", "N3", 4),
            ("date_count", "2005.10.02", 7),
            ("date_count", "2005.10.01", 6),
            ("date_count", None, 1),
        ],
        METRIC_SCHEMA,
    )
    changes = frame(
        spark,
        [
            ("errors_count", None, 2, 0),
            ("errors_count", None, 3, 1),
            ("errors_count", None, 5, 2),
            ("app_busy_num", "N1", 1, 0),
            ("app_busy_num", "N1", 5, 1),
            ("app_busy_num", "N2", 3, 1),
            ("date_count", "2005-10-01", 5, 2),
            ("date_count", None, 2, 2),
        ],
        "metric string, key string, n long, epoch_id long",
    )
    merged = {(m, k): n for m, k, n in rows_of(serving.merge_counts(hist, serving.latest_counts(changes)))}
    assert merged[("errors_count", None)] == 15
    assert merged[("date_count", "2005-10-01")] == 11 and merged[("date_count", "2005-10-02")] == 7
    assert merged[("date_count", None)] == 3
    assert min((n, k) for (m, k), n in merged.items() if m == "app_busy_num") == (4, "N3")


def test_merged_top_dates_keep_both_spellings(spark):
    hist = frame(spark, [("2005.10.02", 7), ("2005.10.01", 6)], "date string, count long")
    live = frame(spark, [("2005-10-01", 5)], "date string, count long")
    assert rows_of(serving.merge_top_dates(hist, live)) == [("2005.10.02", 7), ("2005.10.01", 6), ("2005-10-01", 5)]
    tied_hist = frame(spark, [("2004.01.01", 5)], "date string, count long")
    assert rows_of(serving.merge_top_dates(tied_hist, live, k=1)) == [("2005-10-01", 5)]


def test_snapshot_history_of_no_events(spark, empty):
    history = snapshot_history(empty.withColumn("epoch_id", F.lit(0).cast("long")))
    assert {name: rows_of(df) for name, df in history.items()} == {
        "fatal_error_counts_10_11": [],
        "total_resynch_counts": [],
        "top5_dates": [],
        "smallest_appbusy_node": [],
    }
