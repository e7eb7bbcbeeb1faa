"""The speed layer, run as real streams over landed record files.

Three files land one after another, each becoming one micro-batch. Every
stored snapshot must equal the batch analysis over the files so far; the
per-minute snapshot history computed in batch must equal what the stream
stored; a restart from the checkpoint must continue the totals; a retried
epoch must replace its own snapshot.
"""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from log_rows import rows_of, same_bag
from rasflow.operators import serving
from rasflow.operators.counts import running_counts
from rasflow.operators.snapshots import snapshot_history
from rasflow.plans.speed import SPEED_VIEW_SCHEMAS, stack_speed_views
from rasflow.schema import METRIC_SCHEMA, RECORD_SCHEMA, SPEED_VIEWS
from rasflow.sources.records import read_log_stream
from rasflow.sources.store import ViewStore
from rasflow.streaming.speed import (
    SPEED_ANALYSES,
    STREAM_COUNTS,
    SnapshotWriter,
    start_speed_views,
    start_stream_counts,
    stream_events,
)

# Made-up log lines for three micro-batches, with odd rows: a JSON-quoted
# payload, a NULL payload, a cut line, a lower-case level and a late event.
BATCHES = [
    [
        "- 1128124801 2005.10.01 N1 2005-10-01-00.00.01.999999 N1 RAS KERNEL FATAL major internal error",
        "- 1117756800 2005.06.03 N2 2005-06-03-00.00.00.000000 N2 RAS KERNEL INFO re-synch state",
        "- 1130803201 2005.11.01 N2 2005-11-01-00.00.01.000000 N2 RAS APP ERROR resource busy",
        None,
    ],
    [
        '"- 1128124802 2005-10-01 N1 2005-10-01-00.00.02.000000 N1 RAS KERNEL FATAL major internal error"',
        "- 1128124803 2005.10.01 N2 2005-10-01-00.00.03.000000 N2 RAS KERNEL INFO re-synch state",
        "- 1130803202 2005.11.01 N3 2005-11-01-00.00.02.000000 N3 RAS APP ERROR device busy",
        "- 1130803203 2005.11.01 N3 2005-11-01-00.00.03.000000 N3 RAS APP ERROR device busy",
        "- 1 2005.10.01",
    ],
    [
        "- 1128124804 2005.10.01 N3 2005-10-01-00.00.04.000000 N3 RAS KERNEL fatal major internal error",
        "- 1028124804 2004.09.30 N4 2004-09-30-00.00.04.000000 N4 RAS APP WARNING busy wait",
        "- 1130803204 2005.11.01 N1 2005-11-01-00.00.04.000000 N1 RAS KERNEL FATAL major internal error",
    ],
]


def records_frame(spark, lines, partition, first_offset):
    rows = [
        (None, None if line is None else line.encode(), "ras-live", partition, first_offset + i, None, 0)
        for i, line in enumerate(lines)
    ]
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    return df.withColumn("timestamp", F.lit("2024-06-01 00:00:00").cast("timestamp"))


def land(spark, folder, index):
    records_frame(spark, BATCHES[index], 0, 100 * index).coalesce(1).write.mode("append").parquet(folder)


def snapshot_rows(spark, store, name):
    snaps = store.read_snapshots(spark, name, SPEED_VIEW_SCHEMAS[name])
    return stack_speed_views({name: snaps}, with_epoch=True)


def batch_snapshot(spark, upto, name):
    lines = [line for batch in BATCHES[: upto + 1] for line in batch]
    events = stream_events(records_frame(spark, lines, 0, 0))
    return stack_speed_views({name: SPEED_ANALYSES[name](events)})


@pytest.fixture()
def folders():
    base = tempfile.mkdtemp(prefix="rasflow-stream-")
    return f"{base}/landing", ViewStore(f"{base}/store"), f"{base}/checkpoints"


def run_epochs(spark, landing, store, checkpoints, epochs, queries=None):
    for index in epochs:
        land(spark, landing, index)
        if queries is None:
            source = read_log_stream(spark, landing)
            queries = start_speed_views(source, store, checkpoints, {"processingTime": "0 seconds"})
        for q in queries:
            q.processAllAvailable()
    return queries


def test_every_snapshot_equals_batch_over_files_so_far(spark, folders):
    landing, store, checkpoints = folders
    queries = run_epochs(spark, landing, store, checkpoints, range(3))
    for q in queries:
        q.stop()
    for name in SPEED_VIEWS:
        stored = rows_of(snapshot_rows(spark, store, name))
        for epoch in range(3):
            want = [(v, epoch, p, i, n) for v, p, i, n in rows_of(batch_snapshot(spark, epoch, name))]
            assert same_bag([r for r in stored if r[1] == epoch], want), (name, epoch)


def test_batch_snapshot_history_equals_streamed_store(spark, folders):
    landing, store, checkpoints = folders
    queries = run_epochs(spark, landing, store, checkpoints, range(3))
    for q in queries:
        q.stop()
    tagged = [
        records_frame(spark, batch, 0, 100 * i).withColumn("epoch_id", F.lit(i).cast("bigint"))
        for i, batch in enumerate(BATCHES)
    ]
    records = tagged[0].unionByName(tagged[1]).unionByName(tagged[2])
    lines = records.select("epoch_id", F.col("value").cast("string").alias("line"))
    from rasflow.functions.parsing import parse_log_lines

    history = snapshot_history(parse_log_lines(lines, column="line", keep=("epoch_id",)))
    for name in SPEED_VIEWS:
        assert same_bag(
            rows_of(stack_speed_views({name: history[name]}, with_epoch=True)),
            rows_of(snapshot_rows(spark, store, name)),
        ), name


def test_restart_resumes_totals(spark, folders):
    landing, store, checkpoints = folders
    queries = run_epochs(spark, landing, store, checkpoints, range(2))
    for q in queries:
        q.stop()
    run_epochs_again = run_epochs(spark, landing, store, checkpoints, [2])
    for q in run_epochs_again:
        q.stop()
    for name in SPEED_VIEWS:
        snaps = rows_of(snapshot_rows(spark, store, name))
        last = max(r[1] for r in snaps)
        want = rows_of(batch_snapshot(spark, 2, name))
        assert same_bag([(r[0], r[2], r[3], r[4]) for r in snaps if r[1] == last], want), name


def test_retried_epoch_replaces_its_snapshot(spark):
    store = ViewStore(tempfile.mkdtemp(prefix="rasflow-retry-"))
    writer = SnapshotWriter(store, "v")
    writer(spark.createDataFrame([("a", 1)], "item string, n long"), 0)
    writer(spark.createDataFrame([("a", 2)], "item string, n long"), 1)
    writer(spark.createDataFrame([("a", 3), ("b", 1)], "item string, n long"), 1)
    got = rows_of(store.read_view(spark, "v").select("item", "n", F.col("epoch_id").cast("long")))
    assert sorted(got) == [("a", 1, 0), ("a", 3, 1), ("b", 1, 1)]


def test_stream_counts_equal_batch_counts_after_restart(spark, folders):
    landing, store, checkpoints = folders
    land(spark, landing, 0)
    land(spark, landing, 1)
    q = start_stream_counts(read_log_stream(spark, landing), store, checkpoints, {"processingTime": "0 seconds"})
    q.processAllAvailable()
    q.stop()
    land(spark, landing, 2)
    q = start_stream_counts(read_log_stream(spark, landing), store, checkpoints, {"processingTime": "0 seconds"})
    q.processAllAvailable()
    q.stop()
    live = serving.latest_counts(store.read_snapshots(spark, STREAM_COUNTS, METRIC_SCHEMA))
    lines = [line for batch in BATCHES for line in batch]
    want = serving.with_errors_row(running_counts(stream_events(records_frame(spark, lines, 0, 0))))
    assert same_bag(rows_of(live), rows_of(want))


def test_resume_offsets_point_past_the_last_record(spark):
    from rasflow.plans.live import resume_offsets

    recs = records_frame(spark, BATCHES[0], 0, 10).unionByName(records_frame(spark, BATCHES[1], 3, 50))
    (topic, offsets), = rows_of(resume_offsets(recs))
    assert topic == "ras-live" and json.loads(offsets) == {"0": 14, "1": -2, "2": -2, "3": 55}
    (_, offsets), = rows_of(resume_offsets(recs, partitions=5))
    assert json.loads(offsets)["4"] == -2


def test_text_log_stream_feeds_the_speed_views(spark, folders):
    landing, store, checkpoints = folders
    lines = [line for line in BATCHES[0] + BATCHES[1] if line is not None]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(landing)
    source = read_log_stream(spark, landing, source="text")
    queries = start_speed_views(source, store, checkpoints, {"availableNow": True})
    for q in queries:
        q.awaitTermination()
    events = stream_events(records_frame(spark, lines, 0, 0))
    for name in SPEED_VIEWS:
        stored = [r[:1] + r[2:] for r in rows_of(snapshot_rows(spark, store, name))]
        want = rows_of(stack_speed_views({name: SPEED_ANALYSES[name](events)}))
        assert same_bag(stored, want), name


def test_one_shared_query_stores_the_same_snapshots(spark, folders):
    from rasflow.streaming.speed import start_shared_speed_views

    landing, store, checkpoints = folders
    shared = ViewStore(store.root + "_shared")
    queries = None
    for index in range(3):
        land(spark, landing, index)
        if queries is None:
            queries = start_speed_views(read_log_stream(spark, landing), store, checkpoints, {"processingTime": "0 seconds"})
            queries.append(
                start_shared_speed_views(
                    read_log_stream(spark, landing), shared, checkpoints + "_shared", {"processingTime": "0 seconds"}
                )
            )
        for q in queries:
            q.processAllAvailable()
    for q in queries:
        q.stop()
    for name in SPEED_VIEWS:
        assert same_bag(rows_of(snapshot_rows(spark, shared, name)), rows_of(snapshot_rows(spark, store, name))), name


def test_views_without_matches_read_back_empty(spark, folders):
    from rasflow.plans.speed import final_snapshot, read_snapshots
    from rasflow.streaming.speed import start_shared_speed_views

    landing, store, checkpoints = folders
    records_frame(spark, [BATCHES[0][0]], 0, 0).coalesce(1).write.parquet(landing)
    for start in (start_shared_speed_views, lambda *a: start_speed_views(*a)):
        target = ViewStore(tempfile.mkdtemp(prefix="rasflow-empty-"))
        started = start(read_log_stream(spark, landing), target, tempfile.mkdtemp(prefix="rasflow-ck-"), {"availableNow": True})
        for q in started if isinstance(started, list) else [started]:
            q.awaitTermination()
        assert rows_of(final_snapshot(spark, target, "smallest_appbusy_node")) == []
        assert rows_of(read_snapshots(spark, target, "smallest_appbusy_node")) == []
        assert rows_of(final_snapshot(spark, target, "fatal_error_counts_10_11")) == [(1,)]
