"""Small tables worked out by hand for the dashboard and upkeep questions."""

from __future__ import annotations

from rasflow.operators.activity import component_level_counts
from rasflow.operators.quality import late_event_share
from rasflow.plans import history, live, speed, upkeep


def test_component_level_counts(spark):
    events = spark.createDataFrame(
        [("KERNEL", "FATAL"), ("KERNEL", "fatal"), ("KERNEL", "FATAL"), (None, None)], "system_component string, level string"
    )
    found = {tuple(r) for r in component_level_counts(events).collect()}
    assert found == {("KERNEL", "FATAL", 2), ("KERNEL", "fatal", 1), (None, None, 1)}


def test_late_event_share(spark):
    rows = [(7200, 7200), (7201, 3600), (7300, 3700), (-1, 5), (None, 1)]
    events = spark.createDataFrame(rows, "timestamp long, at long").selectExpr("timestamp", "timestamp_seconds(at) datetime")
    found = {r.sent_hour: tuple(r)[1:] for r in late_event_share(events).collect()}
    assert found == {2: (3, 1 / 3, 0.0, 0.0), -1: (1, 0.0, 0.0, 0.0)}


def test_sums_agree_with_the_tables(spark, odd_root):
    total = sum(r.n for r in upkeep.history_partition_counts(spark, odd_root).collect())
    assert total == history.all_history_events(spark, odd_root).count()
    late = sum(r.events for r in live.late_event_share(spark, odd_root).collect())
    assert late == sum(r.n for r in live.event_lateness_profile(spark, odd_root).collect())
    latest = {}
    for r in speed.stream_counts_history(spark, odd_root).orderBy("epoch_id").collect():
        latest[r.metric, r.key] = r.n
    assert latest == {(r.metric, r.key): r.n for r in speed.latest_counts(spark, odd_root).collect()}


def test_counts_that_stay_the_same_are_no_change(spark):
    # In minute 2 the month has events but no new match, and so has the day without a key in minute 3.
    stored = [("resynch", "2024-6", 0, 0), ("resynch", "2024-6", 1, 1), ("resynch", "2024-6", 1, 2), ("resynch", "2024-6", 2, 5)]
    stored += [("date", None, 1, 1), ("date", None, 1, 3), ("date", None, 2, 4)]
    history = spark.createDataFrame(stored, "metric string, key string, n long, epoch_id long")
    found = {tuple(r) for r in speed.without_unchanged(history).collect()}
    assert found == set(stored) - {("resynch", "2024-6", 1, 2), ("date", None, 1, 3)}
