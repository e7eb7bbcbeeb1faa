"""Merged snapshots: every row is read once at any moment, and few files are left."""

from __future__ import annotations

import glob
import tempfile

import pytest

from log_rows import rows_of, same_bag
from rasflow.plans import speed
from rasflow.sources import merging
from rasflow.sources.store import ViewStore

SCHEMA = speed.SPEED_VIEW_SCHEMAS["top5_dates"]


def snapshot(spark, epoch, changed=0):
    return spark.createDataFrame([(f"day {i}", epoch * 10 + i + changed) for i in range(epoch % 3 + 1)], SCHEMA)


def test_rows_are_those_of_the_snapshot_history(spark, small_root):
    merged = rows_of(speed.compact_speed_store(spark, small_root))
    assert merged and same_bag(merged, rows_of(speed.speed_snapshot_history(spark, small_root)))


def test_readers_see_every_row_once_while_epochs_are_merged(spark, monkeypatch):
    store = ViewStore(tempfile.mkdtemp(prefix="rasflow-merging-"))
    writer = merging.MergingWriter(store, "top5_dates", merge_after=4)
    expected, earlier = set(), None
    for epoch in range(14):
        writer(snapshot(spark, epoch), epoch)
        expected |= {(*r, epoch) for r in rows_of(snapshot(spark, epoch))}
        rows = rows_of(merging.read_merged(spark, store, "top5_dates", SCHEMA))
        assert len(rows) == len(expected) and set(rows) == expected
        if earlier:
            # A reader that began one epoch ago still finds its files.
            assert len(rows_of(earlier[0])) == earlier[1]
        earlier = merging.read_merged(spark, store, "top5_dates", SCHEMA), len(rows)
    # The newest epoch is written again, and replaces its own rows only.
    writer(snapshot(spark, 13, changed=5), 13)
    expected = {r for r in expected if r[-1] != 13} | {(*r, 13) for r in rows_of(snapshot(spark, 13, changed=5))}
    # A merge that stops before its list is written changes nothing, and neither does merging again.
    with monkeypatch.context() as stopped:
        stopped.setattr(merging, "BLOCKS", None)
        with pytest.raises(Exception):
            writer.merge(spark, SCHEMA)
    for _ in range(3):
        assert set(rows_of(merging.read_merged(spark, store, "top5_dates", SCHEMA))) == expected
        writer.merge(spark, SCHEMA)
    assert len(rows_of(merging.read_merged(spark, store, "top5_dates", SCHEMA))) == len(expected)
    assert len(glob.glob(f"{store.path('top5_dates')}/epoch_id=*")) == 1


def test_folders_of_an_earlier_run_are_merged_but_not_removed(spark):
    store = ViewStore(tempfile.mkdtemp(prefix="rasflow-merging-"))
    for epoch in range(5):
        store.append_snapshot(snapshot(spark, epoch), epoch, "top5_dates")
    before = rows_of(merging.read_merged(spark, store, "top5_dates", SCHEMA))
    writer = merging.MergingWriter(store, "top5_dates")
    writer.merge(spark, SCHEMA)
    writer.merge(spark, SCHEMA)
    assert same_bag(before, rows_of(merging.read_merged(spark, store, "top5_dates", SCHEMA)))
    assert merging.merged_blocks(spark, store, "top5_dates")[1][0].through == 3
    assert len(glob.glob(f"{store.path('top5_dates')}/epoch_id=*")) == 5
