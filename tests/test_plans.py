"""Plan checks: filters and column pruning reach the Parquet scan, no per-row Python."""

from __future__ import annotations

from rasflow.operators import analyses
from rasflow.plans import history, live, speed


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_archive_filter_and_columns_reach_the_scan(spark, small_root):
    plan = plan_of(analyses.top_fatal_nodes(history.archive_events(spark, small_root)))
    assert "PushedFilters: [IsNotNull(level), EqualTo(level,FATAL)]" in plan
    assert "ReadSchema: struct<node:string,level:string>" in plan


def test_line_parse_reads_only_the_text(spark, small_root):
    plan = plan_of(history.fatal_error_count(spark, small_root))
    assert "ReadSchema: struct<value:string>" in plan


def test_raw_text_filter_reaches_the_scan(spark, small_root):
    plan = plan_of(history.fatal_error_count(spark, small_root))
    assert "StringContains(value,major internal error)" in plan and "StringContains(value,FATAL)" in plan


def test_no_row_at_a_time_python(spark, small_root):
    for df in (
        history.batch_views(spark, small_root),
        live.parse_stream_records(spark, small_root),
        speed.speed_snapshot_history(spark, small_root),
    ):
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_is_not_a_full_sort(spark, small_root):
    plan = plan_of(history.top_messages(spark, small_root))
    assert "TakeOrderedAndProject" in plan


def test_batch_counts_shuffle_once_after_map_side_sums(spark, small_root):
    from rasflow.operators.counts import history_counts

    plan = plan_of(history_counts(history.log_events(spark, small_root)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan


def test_interval_top_k_limits_before_shuffling(spark, small_root):
    from rasflow.operators.snapshots import snapshot_history

    top5 = snapshot_history(speed.minute_events(spark, small_root))["top5_dates"]
    plan = top5._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("WindowGroupLimit") >= 4


def test_failure_sequences_shuffle_no_warning_once_per_failure(spark, small_root):
    from rasflow.operators import sequences

    events = history.all_history_events(spark, small_root)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as with tables too large to be sent to every task
    try:
        gathered = plan_of(sequences.warnings_before_failures(events))
        counted = plan_of(sequences.failure_sequences(events))
    finally:
        spark.conf.set(threshold, before)
    after_match, match, _ = gathered.partition("SortMergeJoin")
    assert match and "Exchange" not in after_match
    assert "SortMergeJoin" not in counted and counted.count("Exchange hashpartitioning") == 1
    assert "partial_count" in counted
