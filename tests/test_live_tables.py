"""The clean event table and the hourly counts: against SQL, by hand, and across a restart."""

from __future__ import annotations

import json

import pytest

from log_rows import duckdb_rows, rows_of, same_bag
from rasflow.plans import live_tables, live_tables_sql
from rasflow.schema import RECORD_SCHEMA
from rasflow.sources.records import read_log_stream
from rasflow.sources.store import ViewStore
from rasflow.streaming import clean
from rasflow.streaming.speed import REPLAY_TRIGGER, await_all

CASES = [
    (live_tables.clean_live_events, live_tables_sql.CLEAN_LIVE_EVENTS),
    (live_tables.live_hourly_levels, live_tables_sql.LIVE_HOURLY_LEVELS),
]


@pytest.mark.parametrize("scale", ["small_root", "odd_root"])
@pytest.mark.parametrize("job,sql", CASES, ids=["clean_live_events", "live_hourly_levels"])
def test_job_matches_its_sql(request, spark, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert same_bag(rows_of(job(spark, root)), duckdb_rows(root, sql))


def line(clock: str, level: str = "INFO") -> str:
    """A log line made up for the test."""
    return f"- 1717243200 2024-06-01 n1 {clock}.000000 n1 RAS KERNEL {level} fan ok"


def test_retries_and_late_events_across_a_restart(spark, tmp_path):
    fresh, edge, late = line("2024-06-03-11.59.59"), line("2024-06-01-12.00.00"), line("2024-06-01-11.59.59")
    batches = [[fresh, json.dumps(fresh), late, None], [fresh, edge, json.dumps(fresh)[:-5], "- x", ""]]
    store = ViewStore(str(tmp_path / "store"))
    offset = 0
    for values in batches:
        rows = []
        for value in values:
            rows.append((None, None if value is None else value.encode(), "t", 0, offset))
            offset += 1
        df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
        df = df.selectExpr("*", "TIMESTAMP'2024-06-03 12:00:00' AS timestamp", "0 AS timestamp_type")
        df.select(*RECORD_SCHEMA.names).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        for start in (clean.start_clean_events, clean.start_hourly_levels):
            await_all(start(read_log_stream(spark, str(tmp_path / "in")), store, str(tmp_path / "state"), REPLAY_TRIGGER))
    assert store.read_view(spark, clean.CLEAN_EVENTS).count() == 3
    assert {r.offset for r in store.read_view(spark, clean.BROKEN_RECORDS).collect()} == {3, 6, 7, 8}
    assert {r.offset for r in store.read_view(spark, clean.UNCOUNTED_EVENTS).collect()} == {2, 3, 7, 8}
    counts = store.read_snapshots(spark, clean.HOURLY_LEVELS, live_tables.HOURLY_SCHEMA)
    found = counts.selectExpr("date_format(hour, 'dd HH')", "level", "count", "epoch_id").collect()
    assert {tuple(r) for r in found} == {("03 11", "INFO", 2, 0), ("03 11", "INFO", 4, 1), ("01 12", "INFO", 1, 1)}


def test_each_payload_is_decoded_once_in_either_query(spark, tmp_path, capsys):
    # Payloads made up for the test: quoted twice and plain, cut, empty, null, and one with an epoch beyond 64 bits.
    whole = line("2024-06-03-11.59.59")
    values = [json.dumps(whole), json.dumps(whole), whole, json.dumps(whole)[:-5], "", None, whole.replace("1717243200", "9" * 19)]
    rows = [(None, None if v is None else v.encode(), "t", 0, i) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    df = df.selectExpr("*", "TIMESTAMP'2024-06-03 12:00:00' AS timestamp", "0 AS timestamp_type")
    df.select(*RECORD_SCHEMA.names).write.parquet(str(tmp_path / "in"))
    store = ViewStore(str(tmp_path / "store"))
    queries = clean.start_clean_events(read_log_stream(spark, str(tmp_path / "in")), store, str(tmp_path / "state"), REPLAY_TRIGGER)
    await_all(queries)
    assert store.read_view(spark, clean.CLEAN_EVENTS).count() == 1
    assert {r.offset for r in store.read_view(spark, clean.BROKEN_RECORDS).collect()} == {3, 4, 5, 6}
    for query in queries:
        capsys.readouterr()
        query.explain()
        assert capsys.readouterr().out.count("parseJson") == 1
