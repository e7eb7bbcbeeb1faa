"""Days on which a component begins to log lastingly more or less."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHORTEST_RUN = 7
PENALTY = 3.0
#: Costs that differ by less are equal.
EQUAL = 1e-9


def change_places(counts: np.ndarray, shortest: int = SHORTEST_RUN, penalty: float = PENALTY) -> list[int]:
    """Where to cut daily counts into runs of steady level, at the least cost over all ways to cut them.

    The cost is the squared distance of ``ln(1 + count)`` from its run's mean,
    and for each cut a penalty in proportion to the noise from day to day. Of
    equally cheap ways, one with the fewest cuts is taken.
    """
    n = len(counts)
    if n < 2 * shortest:
        return []
    level = np.log1p(counts)
    level = level - level[0]
    price = penalty * np.mean(np.diff(level) ** 2) / 2 * np.log(n)
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (level, level**2))
    cost, cuts, before = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = -price
    for end in range(shortest, n + 1):
        start = np.arange(end - shortest + 1)
        own = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        total = cost[start] + own + price
        cheapest = np.flatnonzero(total <= total.min() + EQUAL)
        best = cheapest[np.argmin(cuts[cheapest])]
        cost[end], cuts[end], before[end] = total[best], cuts[best] + 1, best
    places, end = [], n
    while before[end]:
        end = before[end]
        places.append(int(end))
    return places[::-1]


def component_rate_changes(events: DataFrame) -> DataFrame:
    """For components with events on at least half of all days: the days of change, and the events a day before and after.

    Spark counts the events of each day; a component's series then has one number
    a day and is cut in one task.
    """
    timed = events.where("datetime IS NOT NULL AND system_component IS NOT NULL")
    daily = timed.groupBy("system_component", F.to_date("datetime").alias("day")).agg(F.count("*").alias("events"))
    # One row a day, so a single ordered window is small.
    days = daily.select("day").distinct().select("day", F.row_number().over(Window.orderBy("day")).alias("place"))

    def changes(series: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(series["days"].iloc[0])
        counts[series["place"] - 1] = series["events"]
        places = change_places(counts) if 2 * len(series) >= len(counts) else []
        means = [float(run.mean()) for run in np.split(counts, places)]
        rows = [(series["system_component"].iloc[0], p + 1, *pair) for p, *pair in zip(places, means, means[1:])]
        return pd.DataFrame(rows, columns=["system_component", "place", "before", "after"])

    series = daily.join(days, "day").withColumn("days", days.select(F.max("place")).scalar())
    found = series.groupBy("system_component").applyInPandas(changes, "system_component string, place int, before double, after double")
    return found.join(days, "place").select("system_component", F.col("day").alias("change_day"), "before", "after")
