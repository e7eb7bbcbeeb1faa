"""Rated live warnings and their outcomes against plain Python, in any order and across restarts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from log_rows import rows_of
from rasflow.operators.failures import failure_precursors
from rasflow.plans import live_tables
from rasflow.plans.live import parse_stream_records, records
from rasflow.schema import RECORD_SCHEMA
from rasflow.sources.records import read_log_stream
from rasflow.sources.store import ViewStore
from rasflow.streaming.risk import current_risks, start_failure_risks
from rasflow.streaming.speed import REPLAY_TRIGGER, await_all


def test_job_counts_what_precursors_count(spark, odd_root):
    sent = records(spark, odd_root).select("partition", "offset", F.col("timestamp").alias("sent_at"))
    events = parse_stream_records(spark, odd_root).join(sent, ["partition", "offset"])
    events = events.where("datetime >= sent_at - INTERVAL 48 HOURS")
    want = {r.pattern: (r.warnings, r.followed) for r in failure_precursors(events).collect()}
    found = live_tables.live_failure_risk(spark, odd_root)
    counted = found.groupBy("pattern").agg(F.count("*"), F.count("fatal_at"))
    assert {r[0]: tuple(r)[1:] for r in counted.collect()} == want and want
    assert found.where("history_share > 0").count() > 0


def test_outcomes_in_any_order_and_across_restarts(spark, tmp_path):
    rng = random.Random(4)
    base = 1_717_243_200  # 2024-06-01 12:00:00
    events = []
    for _ in range(240):
        # Log lines made up for the test.
        events.append((rng.choice(("n1", "n2")), rng.randrange(0, 40_000), rng.choice(("FATAL", "INFO", "INFO", "fatal"))))
    shares = spark.createDataFrame([("fan * slow", 0.25)], "pattern string, share double")
    store, checkpoints = ViewStore(str(tmp_path / "store")), str(tmp_path / "state")
    for part in range(3):
        rows = []
        for i, (node, at, level) in enumerate(events):
            if i % 3 == part:
                clock = f"2024-06-01-{at // 3600:02}.{at // 60 % 60:02}.{at % 60:02}.000000"
                line = f"- {base} 2024-06-01 {node} {clock} {node} RAS KERNEL {level} fan {i} {'slow' if i % 2 else 'lost'}"
                rows.append((line.encode(), i))
        df = spark.createDataFrame(rows, "value binary, offset long").selectExpr(
            "CAST(NULL AS binary) AS key", "value", "'t' AS topic", "0 AS partition", "offset",
            f"timestamp_seconds({base}) AS timestamp", "0 AS timestamp_type",
        )
        df.select(*RECORD_SCHEMA.names).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = read_log_stream(spark, str(tmp_path / "in"))
        await_all([start_failure_risks(stream, shares, store, checkpoints, REPLAY_TRIGGER)])
        seen = [(i, *e) for i, e in enumerate(events) if i % 3 <= part]
        fatal = [(node, at) for _, node, at, level in seen if level == "FATAL"]
        want = set()
        for i, node, at, level in seen:
            if level != "FATAL":
                after = [t for n, t in fatal if n == node and 0 < t - at <= 3600]
                want.add((i, node, at, 0.25 if i % 2 else None, min(after, default=None)))
        day = "unix_seconds(TIMESTAMP '2024-06-01')"
        found = rows_of(
            current_risks(spark, store).selectExpr(
                "offset", "node", f"unix_seconds(datetime) - {day}", "history_share", f"unix_seconds(fatal_at) - {day}"
            )
        )
        assert set(found) == want and len(found) == len(want)
