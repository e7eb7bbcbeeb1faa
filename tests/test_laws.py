"""Laws of the exact merge: it does not depend on how events split between layers."""

from __future__ import annotations

from pyspark.sql import functions as F

from log_rows import rows_of, same_bag
from rasflow.functions.keys import dashed_date
from rasflow.operators import counts, serving
from rasflow.operators.reports import report_record
from rasflow.plans import batch, history, live, serving as serving_jobs


def dashed(counts):
    key = F.when(F.col("metric") == "date_count", dashed_date("key")).otherwise(F.col("key"))
    return counts.select("metric", key.alias("key"), "n").groupBy("metric", "key").agg(F.sum("n").alias("n"))


def test_merge_equals_counts_over_both_layers(spark, odd_root):
    hist = history.log_events(spark, odd_root)
    live_events = live.live_events(live.records(spark, odd_root))
    merged = serving.merge_counts(
        counts.live_metric_counts(counts.history_counts(hist)),
        serving.with_errors_row(counts.running_counts(live_events)),
    )
    together = dashed(counts.live_metric_counts(counts.history_counts(hist.unionByName(live_events))))
    assert same_bag(rows_of(merged), rows_of(together))


def test_merge_does_not_depend_on_the_split(spark, odd_root):
    events = history.log_events(spark, odd_root).withColumn("side", F.abs(F.xxhash64("node", "message_content")) % 3)
    answers = []
    for live_sides in ([0], [0, 1], [1, 2]):
        is_live = F.col("side").isin(*live_sides)
        hist_part = events.where(~is_live).drop("side")
        live_part = events.where(is_live).drop("side")
        answers.append(
            rows_of(
                serving.merge_counts(
                    counts.live_metric_counts(counts.history_counts(hist_part)),
                    serving.with_errors_row(counts.running_counts(live_part)),
                )
            )
        )
    assert same_bag(answers[0], answers[1]) and same_bag(answers[1], answers[2])


def test_exact_report_equals_batch_report_over_all_events(spark, small_root):
    hist_store = serving_jobs.history_store(spark, small_root)
    hist = history.log_events(spark, small_root)
    live_events = live.live_events(live.records(spark, small_root))
    merged = serving.merge_counts(
        counts.live_metric_counts(batch.read_counts(spark, hist_store)),
        serving.with_errors_row(counts.running_counts(live_events)),
    )
    exact = rows_of(
        report_record(serving_jobs.exact_stacked(spark, hist_store, merged), resynch_field="total_resynch_counts")
    )[0]
    all_events = hist.unionByName(live_events).withColumn("date", dashed_date("date"))
    everything = rows_of(
        report_record(batch.stack_views(batch.views_from_counts(counts.history_counts(all_events))))
    )[0]
    assert exact[:4] == everything[:4]
