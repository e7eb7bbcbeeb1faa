"""Approximate top-k keeps its stated bound against exact counts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from log_rows import rows_of
from rasflow.operators.heavy_hitters import approx_top_k, frequent_items
from rasflow.plans import history


def exact_counts(df, key):
    return {r[0]: r[1] for r in df.groupBy(key).count().collect()}


def check_bound(got, exact, n, k, slack):
    """Counts within slack*N; keys well above the k-th count kept, keys well below left out."""
    counts = sorted(exact.values(), reverse=True)
    t = counts[k - 1] if len(counts) >= k else 0
    got_keys = {key for key, _ in got}
    assert len(got) <= k and len(got_keys) == len(got)
    for key, c in got:
        assert abs(c - exact.get(key, 0)) <= slack * n
    for key, f in exact.items():
        if f >= t + 2 * slack * n:
            assert key in got_keys
        if f < t - 2 * slack * n:
            assert key not in got_keys
    assert got == sorted(got, key=lambda r: (-r[1], r[0] is not None, r[0] or ""))


@pytest.mark.parametrize("scale", ["small_root", "odd_root"])
@pytest.mark.parametrize(
    "job,key,k,fatal",
    [
        (history.approx_top_fatal_nodes, "node", 20, True),
        (history.approx_top_messages, "message_content", 20, False),
        (history.approx_top_dates, "date", 5, False),
    ],
)
def test_queries_keep_the_bound(request, spark, scale, job, key, k, fatal):
    root = request.getfixturevalue(scale)
    events = history.log_events(spark, root)
    if fatal:
        events = events.where(F.col("level") == "FATAL")
    exact = exact_counts(events, key)
    check_bound(rows_of(job(spark, root)), exact, events.count(), k, 0.001)


def test_tiny_sketches_keep_their_bound(spark):
    # Made-up keys: a few heavy ones, a hot key and a long tail, over many partitions.
    rng = random.Random(7)
    rows = [("hot",)] * 3000 + [(None,)] * 400 + [("",)] * 300
    rows += [(f"k{rng.randint(0, 40)}",) for _ in range(4000)]
    rows += [(f"tail{i}",) for i in range(3000)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "key string").repartition(23)
    exact = exact_counts(df, "key")
    n = len(rows)
    tracked = 48  # a table of 64
    off = 3.5 / 64 * n
    est = {r[0]: r[1] for r in frequent_items(df, "key", tracked).collect()}
    for key, c in est.items():
        assert abs(c - exact[key]) <= off
    assert all(key in est for key, f in exact.items() if f > 2 * off)
    top = rows_of(approx_top_k(df, "key", 3, tracked))
    assert [r[0] for r in top][:1] == ["hot"]
