"""Lateness over the whole range of epochs, and waiting for several streaming queries."""

from __future__ import annotations

import time

import pytest

from rasflow.operators.quality import duplicate_lines, lateness_profile
from rasflow.streaming.speed import await_all


def test_lateness_hours_are_exact_at_both_ends_of_64_bits(spark):
    epochs = [3600, 3599, -1, -3601, (1 << 63) - 1, -(1 << 63)]
    events = spark.createDataFrame([(e,) for e in epochs], "timestamp long").selectExpr(
        "timestamp", "timestamp_seconds(0) AS datetime"
    )
    found = {r.lateness_hours: r.n for r in lateness_profile(events).collect()}
    expected = {}
    for e in epochs:
        expected[e // 3600] = expected.get(e // 3600, 0) + 1
    assert found == expected


def test_duplicate_lines_by_hand(spark):
    lines = spark.createDataFrame([("a",), ("b",), ("a",), ("",), ("",), ("",)], "value string")
    found = duplicate_lines(lines)
    assert {tuple(r) for r in found.collect()} == {("a", 2), ("", 3)}


def test_a_failing_query_stops_the_others(spark, tmp_path):
    def fail(df, epoch):
        raise ValueError("the sink is full")

    rates = spark.readStream.format("rate").load()
    kept = rates.writeStream.foreachBatch(lambda df, epoch: None).option("checkpointLocation", str(tmp_path / "a")).start()
    failing = rates.writeStream.foreachBatch(fail).option("checkpointLocation", str(tmp_path / "b")).start()
    began = time.time()
    with pytest.raises(Exception, match="the sink is full"):
        await_all([kept, failing])
    assert time.time() - began < 60
    assert not kept.isActive
