"""History and the live layer in one store: every event counts once, whatever is stopped or repeated."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from rasflow.plans import cycle, history, serving
from rasflow.plans.live import records
from rasflow.plans.speed import record_stream
from rasflow.sources.history import read_history
from rasflow.sources.store import ViewStore
from rasflow.streaming.speed import REPLAY_TRIGGER, await_all

SAME_IN_BOTH = ("errors_count", "total_resynch_counts", "top5_dates", "smallest_appbusy_node")


def test_reports_agree_before_and_after_a_handover(spark, odd_root):
    before, after = (r.asDict(recursive=True) for r in cycle.layer_cycle(spark, odd_root).collect())
    exact = serving.realtime_report_exact(spark, odd_root).first().asDict(recursive=True)
    assert (before.pop("stage"), after.pop("stage")) == ("before", "after")
    assert before == exact
    assert {k: after[k] for k in SAME_IN_BOTH} == {k: exact[k] for k in SAME_IN_BOTH}
    assert after["fatal_node_frequency"] != exact["fatal_node_frequency"]


def test_a_handover_stopped_halfway_moves_every_event_once(spark, small_root, monkeypatch):
    store = ViewStore(tempfile.mkdtemp(prefix="rasflow-cycle-"))
    events, recs = history.log_events(spark, small_root), records(spark, small_root)
    early = recs.where(F.col("offset") < recs.select(F.median("offset")).first()[0])
    assert 0 < early.count() < recs.count()
    cycle.load_history(events, store)
    with monkeypatch.context() as stopped:
        stopped.setattr(cycle, "_finish", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            cycle.hand_over(early, store)
    assert cycle.generation(spark, store) == 0
    # More records have come by now. They stay with the live layer.
    cycle.hand_over(recs, store)
    assert cycle.generation(spark, store) == 1
    assert read_history(spark, store.path(cycle.EVENTS)).count() == events.count() + early.count()
    await_all([cycle.follow_live(record_stream(spark, small_root), store, REPLAY_TRIGGER)])
    report = cycle.report(spark, store).first().asDict(recursive=True)
    exact = serving.realtime_report_exact(spark, small_root).first().asDict(recursive=True)
    assert {k: report[k] for k in SAME_IN_BOTH} == {k: exact[k] for k in SAME_IN_BOTH}
    cycle.hand_over(recs, store)
    assert read_history(spark, store.path(cycle.EVENTS)).count() == events.count() + recs.count()


def test_exact_reports_read_given_stores_alone(spark, small_root):
    store = ViewStore(tempfile.mkdtemp(prefix="rasflow-cycle-"))
    cycle.load_history(history.log_events(spark, small_root), store)
    await_all([cycle.follow_live(record_stream(spark, small_root), store, REPLAY_TRIGGER)])
    layers = {"hist": cycle.batch_layer(store, 0), "live": cycle.live_layer(store, 0)}
    nowhere = "/there/is/no/such/folder"
    exact = serving.realtime_report_exact(spark, small_root)
    assert serving.realtime_report_exact(spark, nowhere, **layers).collect() == exact.collect()
    order = ("metric", "key")
    assert (
        serving.merge_counts(spark, nowhere, **layers).orderBy(*order).collect()
        == serving.merge_counts(spark, small_root).orderBy(*order).collect()
    )
