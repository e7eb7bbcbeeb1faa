"""Outages, nodes that fail together and sequences before failures, against plain Python over made-up events."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from log_rows import rows_of
from rasflow.operators import outages, sequences


def failure_starts(rows) -> dict[str, list[int]]:
    times = defaultdict(list)
    for node, at, level, _ in rows:
        if level == "FATAL" and node is not None and at is not None:
            times[node].append(at)
    starts = {}
    for node, ats in times.items():
        ats.sort()
        starts[node] = [t for before, t in zip([None, *ats], ats) if before is None or t - before > 300]
    return starts


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(5)
    nodes = [f"R0{r}-M{m}-N{n}" for r in range(2) for m in range(2) for n in range(3)] + ["R00-M0", "alone", None]
    levels = ["FATAL", "FATAL", "INFO", "fatal", None]
    rows = [(rng.choice(nodes), rng.randint(-90_000, 200_000), rng.choice(levels), f"{rng.choice('xyz')} {n % 7}") for n in range(2500)]
    rows += [("R07-M0-N" + "ab"[n % 2], n * 290, "FATAL", "down") for n in range(700)]  # one outage over two days
    rows += [("R07-M0-Na", 0, "FATAL", "down"), ("alone", None, "FATAL", "late")]
    df = spark.createDataFrame(rows, "node string, at long, level string, message_content string")
    return rows, df.selectExpr("node", "timestamp_seconds(at) AS datetime", "level", "message_content")


def test_midplane_outages(events):
    rows, df = events
    by_midplane = defaultdict(list)
    for node, at, level, _ in rows:
        if level == "FATAL" and node is not None and at is not None:
            by_midplane["-".join(node.split("-")[:2])].append((at, node))
    want = set()
    for midplane, every in by_midplane.items():
        outage: list = []
        for at, node in [*sorted(every), (1 << 40, "")]:
            if outage and at - outage[-1][0] > 300:
                want.add((midplane, outage[0][0], outage[-1][0], len({n for _, n in outage}), len(outage), outage[0][1]))
                outage = []
            outage.append((at, node))
    columns = "midplane, unix_seconds(started_at), unix_seconds(ended_at), nodes, fatal_events, first_node"
    found = rows_of(outages.midplane_outages(df).selectExpr(*columns.split(", ")))
    assert set(found) == want and len(found) == len(want)
    assert ("R07-M0", 0, 699 * 290, 2, 701, "R07-M0-Na") in want


@pytest.mark.parametrize("slot_rows", [1_000, 2])
def test_nodes_failing_together(events, slot_rows):
    rows, df = events
    starts = failure_starts(rows)
    every = [t for ats in starts.values() for t in ats]
    want = {}
    for a, b in combinations(sorted(starts), 2):
        together = sum(abs(s - t) <= 300 for s in starts[a] for t in starts[b])
        if together >= 2:
            na, nb = len(starts[a]), len(starts[b])
            want[a, b] = (together, na, nb, pytest.approx(na * nb * 600 / (max(every) - min(every))))
    columns = ["node_a", "node_b", "together", "failures_a", "failures_b", "expected"]
    found = rows_of(outages.nodes_failing_together(df, slot_rows=slot_rows).select(*columns))
    assert {r[:2]: r[2:] for r in found} == want and len(found) == len(want) > 5
    assert outages.nodes_failing_together(df.limit(0)).count() == 0


def test_failure_sequences(spark):
    rng = random.Random(2)
    rows = []
    for n in range(60):
        at = n * 5_000 + rng.randint(0, 900)
        rows.append((f"n{n % 4}", at, "FATAL", "down"))
        if n % 3 == 0:  # the planted sequence, with others between
            rows += [(f"n{n % 4}", at - s, "INFO", m) for s, m in ((3600, "fan 1 slow"), (900, "heat"), (1, "fan 2 slow"))]
        rows += [(f"n{n % 4}", at - rng.randint(-50, 4_000), rng.choice(["WARNING", None]), rng.choice(["a", "b", ""])) for _ in range(4)]
    rows += rows[:50]
    kinds = defaultdict(set)
    starts = failure_starts(rows)
    for node, ats in starts.items():
        for start in ats:
            for other, at, level, message in rows:
                if other == node and level != "FATAL" and 0 < start - at <= 3600:
                    kinds[node, start].add((at, " ".join("*" if w.isdigit() else w for w in message.split(" "))))
    shown = Counter()
    for warnings in kinds.values():
        pairs = {(p, q, None) for s, p in warnings for t, q in warnings if s < t}
        triples = {(p, q, r) for s, p in warnings for t, q in warnings for u, r in warnings if s < t < u}
        shown.update(pairs | triples)
    want = {k: (n, pytest.approx(n / len(kinds))) for k, n in shown.items() if n >= 5 and n * 20 >= len(kinds)}
    df = spark.createDataFrame(rows, "node string, at long, level string, message_content string")
    df = df.selectExpr("node", "timestamp_seconds(at) AS datetime", "level", "message_content")
    found = rows_of(sequences.failure_sequences(df).select("first", "second", "third", "failures", "share"))
    assert {r[:3]: r[3:] for r in found} == want and len(found) == len(want)
    assert want["fan * slow", "heat", "fan * slow"][0] >= 20
    assert sequences.failure_sequences(df.limit(0)).count() == 0
