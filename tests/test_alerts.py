"""Live failure alerts against plain Python, in any order and across restarts."""

from __future__ import annotations

import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from log_rows import rows_of
from rasflow.plans import live_tables
from rasflow.plans.live import parse_stream_records, records
from rasflow.schema import RECORD_SCHEMA
from rasflow.sources.records import read_log_stream
from rasflow.sources.store import ViewStore
from rasflow.streaming.alerts import current_alerts, start_failure_alerts
from rasflow.streaming.speed import REPLAY_TRIGGER, await_all


def failures(moments: list[tuple[str, str, int]], newest: int) -> set:
    """Alerts of events given as node, line and send time in microseconds."""
    earliest: dict = {}
    for node, line, at in moments:
        earliest[node, line] = min(at, earliest.get((node, line), at))
    times = defaultdict(list)
    for (node, _), at in earliest.items():
        times[node].append(at)
    found = set()
    for node, every in times.items():
        spans: list[list[int]] = []
        for at in sorted(every):
            if spans and at - spans[-1][1] <= 300_000_000:
                spans[-1][1:] = at, spans[-1][2] + 1
            else:
                spans.append([at, at, 1])
        found |= {(node, a, b, n, newest - b > 300_000_000) for a, b, n in spans}
    return found


def alerts_of(df) -> list[tuple]:
    return rows_of(df.select("node", F.unix_micros("started_at"), F.unix_micros("last_at"), "fatal_events", "cleared"))


@pytest.mark.parametrize("scale", ["small_root", "odd_root"])
def test_job_matches_plain_python(request, spark, scale):
    root = request.getfixturevalue(scale)
    recs = records(spark, root)
    parsed = parse_stream_records(spark, root).where(
        "level = 'FATAL' AND node IS NOT NULL AND timestamp IS NOT NULL AND date IS NOT NULL AND datetime IS NOT NULL "
        "AND message_type IS NOT NULL AND system_component IS NOT NULL"
    )
    fatal = parsed.select("partition", "offset", "node").join(
        recs.select("partition", "offset", "value", F.unix_micros("timestamp").alias("at")).distinct(), ["partition", "offset"]
    )
    text = lambda value: json.loads(value) if value.startswith(b'"') else value.decode()
    moments = [(r.node, text(bytes(r.value)), r["at"]) for r in fatal.collect()]
    newest = recs.select(F.unix_micros(F.max("timestamp"))).first()[0]
    found = alerts_of(live_tables.live_failure_alerts(spark, root))
    assert found and len(found) == len(set(found)) and set(found) == failures(moments, newest)


def test_any_order_and_restarts_give_the_same_alerts(spark, tmp_path):
    rng = random.Random(3)
    base = 1_717_243_200_000_000
    moments = []
    for i in range(60):
        # Log lines made up for the test; some are sent again later.
        node, at = rng.choice(("n1", "n2", "n3")), base + rng.randrange(0, 9_000) * 1_000_000
        line = f"- 1717243200 2024-06-01 {node} 2024-06-01-12.00.00.{i:06} {node} RAS KERNEL FATAL fan {i} lost"
        moments += [(node, line, at + rng.choice((0, 20_000_000))) for _ in range(rng.choice((1, 1, 2)))]
    rng.shuffle(moments)
    store, checkpoints = ViewStore(str(tmp_path / "store")), str(tmp_path / "state")
    for part in range(3):
        rows = [(None, line.encode(), "t", 0, i, at) for i, (_, line, at) in enumerate(moments) if i % 3 == part]
        df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, at long")
        df = df.selectExpr("*", "timestamp_micros(at) AS timestamp", "0 AS timestamp_type").select(*RECORD_SCHEMA.names)
        df.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        await_all([start_failure_alerts(read_log_stream(spark, str(tmp_path / "in")), store, checkpoints, REPLAY_TRIGGER)])
        seen = [m for i, m in enumerate(moments) if i % 3 <= part]
        assert set(alerts_of(current_alerts(spark, store))) == failures(seen, max(at for *_, at in seen))
    # The feed goes on without another failure, which clears what is left.
    calm = "- 1717243200 2024-06-01 n9 2024-06-01-12.00.00.000000 n9 RAS KERNEL INFO fan ok"
    df = spark.createDataFrame([(calm.encode(),)], "value binary").selectExpr(
        "CAST(NULL AS binary) AS key", "value", "'t' AS topic", "0 AS partition", "99L AS offset",
        f"timestamp_micros({base + 20_000_000_000}) AS timestamp", "0 AS timestamp_type",
    )
    df.select(*RECORD_SCHEMA.names).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    await_all([start_failure_alerts(read_log_stream(spark, str(tmp_path / "in")), store, checkpoints, REPLAY_TRIGGER)])
    found = alerts_of(current_alerts(spark, store))
    assert found and all(cleared for *_, cleared in found)
