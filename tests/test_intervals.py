"""Interval top-k agrees with a brute-force scan of every point."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from log_rows import rows_of
from rasflow.operators.intervals import top_k_covering

interval = st.tuples(
    st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d", "e", "f"])),
    st.integers(min_value=0, max_value=9),
    st.integers(min_value=0, max_value=70),
    st.integers(min_value=1, max_value=40),
)


def brute_force(intervals, points, k):
    out = []
    for p in points:
        covering = [(key, v) for key, v, s, e in intervals if s <= p < e]
        covering.sort(key=lambda r: (r[1], r[0] is not None, r[0] or ""))
        out += [(key, v, p, rank + 1) for rank, (key, v) in enumerate(covering[:k])]
    return sorted(out, key=repr)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(interval, min_size=1, max_size=30),
    st.lists(st.integers(min_value=0, max_value=120), min_size=1, max_size=25, unique=True),
    st.integers(min_value=1, max_value=4),
)
def test_matches_brute_force(spark, raw, points, k):
    intervals = [(key, v, s, s + length) for key, v, s, length in raw]
    df = spark.createDataFrame(intervals, "key string, v long, start long, end long")
    pts = spark.createDataFrame([(p,) for p in points], "point long")
    got = top_k_covering(df, pts, k, [F.asc("v"), F.asc_nulls_first("key")])
    got = rows_of(got.select("key", "v", "point", "rank"))
    assert sorted(got, key=repr) == brute_force(intervals, points, k)
