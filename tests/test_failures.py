"""Message patterns, failures and precursors against plain Python over made-up events."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import groupby

import pytest

from rasflow.operators import failures


def pattern(message):
    pieces = message.rstrip(" \t\r").split(" ")
    runs = groupby(pieces, lambda p: any(c in "0123456789" for c in p))
    return " ".join("*" if numbered else " ".join(run) for numbered, run in runs)


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(3)
    levels = ["FATAL", "FATAL", "INFO", "fatal", None]
    rows = [
        (rng.choice(["a", "b", "c", None]), rng.randint(-90_000, 200_000), rng.choice(levels), f"{rng.choice('xyz')} {n % 7} lost")
        for n in range(1500)
    ]
    rows += [("hot", n * 290, "FATAL", "down") for n in range(700)]  # one failure over more than two days
    rows += [("hot", 0, "FATAL", "down"), ("once", 5, "FATAL", ""), ("a", None, "FATAL", "late")]
    df = spark.createDataFrame(rows, "node string, at long, level string, message_content string")
    return rows, df.selectExpr("node", "timestamp_seconds(at) AS datetime", "level", "message_content")


def test_message_pattern(spark):
    messages = ["core 17 0x2f lost at B9", "", "a 1  2 ", "1 2 3", "x\t1 y\t\r", "é ٣ 4b", "end \n", "7 " * 20_000 + "z"]
    df = spark.createDataFrame([(m,) for m in messages], "m string")
    found = [r[0] for r in df.select(failures.message_pattern(df.m)).collect()]
    assert found == [pattern(m) for m in messages]
    assert found[0] == "core * lost at *"


def test_patterns_new_to_the_live_feed(spark, events):
    rows, df = events
    live = spark.createDataFrame([("n", "new 5"), (None, "down")], "node string, message_content string")
    live = live.selectExpr("node", "CAST(NULL AS timestamp) AS datetime", "message_content")
    found = {r.pattern: (r.history_count, r.live_count, r.nodes) for r in failures.message_patterns(df, live).collect()}
    assert found["new *"] == (0, 1, 1) and found["down"] == (701, 1, 1)
    assert sum(h for h, _, _ in found.values()) == len(rows)


def test_node_reliability(events):
    rows, df = events
    times = defaultdict(list)
    for node, at, level, _ in rows:
        if level == "FATAL" and node is not None and at is not None:
            times[node].append(at)
    want = {}
    for node, ats in times.items():
        ats.sort()
        starts = [t for before, t in zip([None, *ats], ats) if before is None or t - before > 300]
        mean = (starts[-1] - starts[0]) / 3600 / (len(starts) - 1) if len(starts) > 1 else None
        want[node] = (len(starts), len(ats), starts[0], starts[-1], mean and pytest.approx(mean))
    columns = "node, failures, fatal_events, unix_seconds(first_failure), unix_seconds(last_failure), mean_hours_between"
    found = {r[0]: tuple(r)[1:] for r in failures.node_reliability(df).selectExpr(*columns.split(", ")).collect()}
    assert found == want and found["hot"][:2] == (1, 701)


def test_failure_precursors(events):
    rows, df = events
    fatal = defaultdict(set)
    for node, at, level, _ in rows:
        if level == "FATAL" and at is not None:
            fatal[node].add(at)
    want = defaultdict(lambda: [0, 0])
    for node, at, level, message in rows:
        if level != "FATAL" and node is not None and at is not None:
            want[pattern(message)][0] += 1
            want[pattern(message)][1] += any(0 < f - at <= 3600 for f in fatal[node])
    found = {r.pattern: [r.warnings, r.followed] for r in failures.failure_precursors(df).collect()}
    assert found == want and 0 < sum(f for _, f in want.values())
