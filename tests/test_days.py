"""Questions about series of days: rate changes of components and distinct nodes over ranges of days."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from functools import cache

import numpy as np

from log_rows import rows_of
from rasflow.operators import active_nodes, rate_changes

FIRST = dt.date(2005, 1, 1)


def cheapest_cuts(counts: list[int]) -> tuple[int, ...]:
    """The best cuts by trying all, straight from the definition of the cost."""
    y, n = [math.log(1 + c) for c in counts], len(counts)
    price = 3 * sum((a - b) ** 2 for a, b in zip(y, y[1:])) / (n - 1) / 2 * math.log(n)

    @cache
    def best(start: int) -> tuple[float, int, tuple[int, ...]]:
        options = []
        for end in range(start + 7, n + 1):
            run = y[start:end]
            own = sum((x - sum(run) / len(run)) ** 2 for x in run)
            if end == n:
                options.append((round(own, 9), 0, ()))
            elif n - end >= 7:
                cost, cuts, places = best(end)
                options.append((round(own + price + cost, 9), cuts + 1, (end, *places)))
        return min(options)

    return best(0)[2]


def test_cuts_are_the_cheapest_of_all():
    rng = random.Random(1)
    for n in (14, 20, 33, 45):
        for _ in range(6):
            levels = [rng.choice((0, 5, 60)) for _ in range(n // 9 + 1)]
            counts = [levels[i // 9] + rng.randint(0, 3) for i in range(n)]
            assert tuple(rate_changes.change_places(np.array(counts, float))) == cheapest_cuts(counts)
    assert rate_changes.change_places(np.full(50, 7.0)) == []
    assert rate_changes.change_places(np.ones(3)) == []


def test_planted_rate_changes_are_found(spark):
    per_day = {"KERNEL": lambda d: 3 if d < 20 else 40, "APP": lambda d: 5, "RARE": lambda d: 9 * (d % 3 == 0)}
    rows = [(c, FIRST + dt.timedelta(d), of(d) + d % 2) for c, of in per_day.items() for d in range(50)]
    df = spark.createDataFrame([r for r in rows if r[0] != "RARE" or r[2] > 1], "system_component string, day date, n int")
    events = df.selectExpr("system_component", "CAST(day AS timestamp) AS datetime", "explode(sequence(1, n)) AS i")
    events = events.unionByName(spark.createDataFrame([(None, None, 1)], events.schema))
    found = rows_of(rate_changes.component_rate_changes(events))
    assert found == [("KERNEL", FIRST + dt.timedelta(20), 3.5, 40.5)]
    assert rate_changes.component_rate_changes(events.limit(0)).count() == 0


def test_active_nodes_over_ranges(spark, tmp_path):
    rng = random.Random(3)
    days = [d for d in range(-20, 500) if d % 11 and not 100 < d < 160]  # some days have no events
    rows = [(f"n{rng.randint(0, 40 if d % 2 else 900)}", d) for d in days for _ in range(rng.randint(1, 60))]
    df = spark.createDataFrame([*rows, (None, 3), ("x", None)], "node string, day int")
    events = df.selectExpr("node", "CAST(date_from_unix_date(day) AS timestamp) AS datetime", "day")
    path = str(tmp_path / "summaries")
    active_nodes.add_active_nodes(events.where("day % 3 != 0 OR day IS NULL"), path, "first")
    for _ in range(2):  # late events; the second try replaces the first
        active_nodes.add_active_nodes(events.where("day % 3 = 0 OR day > 400"), path, "late")
    summaries = active_nodes.daily_summaries(spark, path)
    nodes = defaultdict(set)
    for node, day in rows:
        nodes[day].add(node)
    found = rows_of(active_nodes.active_nodes_by_range(summaries))
    assert sorted((r[0] - dt.date(1970, 1, 1)).days for r in found) == sorted(nodes)
    for day, *numbers in found:
        last = (day - dt.date(1970, 1, 1)).days
        for days_back, number in zip((1, 7, 30, 365), numbers):
            true = len(set().union(*(nodes[d] for d in range(last - days_back + 1, last + 1) if d in nodes)))
            assert abs(number - true) <= max(1, 0.05 * true)
