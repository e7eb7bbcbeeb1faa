"""Kinds of message, the failures of each node, and what precedes them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: FATAL events of a node at most this many seconds apart are one failure.
SAME_FAILURE = 300
HOUR = 3600
DAY = 86400
BLANK_END = r"(?<![ \t\r])[ \t\r]++\z"
#: Words between single spaces that hold a digit, as many as follow each other.
NUMBERED = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+(?: [^ 0-9]*+[0-9][^ ]*+)*+"


def message_pattern(message: Column) -> Column:
    """The message with numbers and ids masked: ``core 17 0x2f lost at B9`` is ``core * lost at *``."""
    return F.regexp_replace(F.regexp_replace(message, BLANK_END, ""), NUMBERED, "*")


def message_patterns(history: DataFrame, live: DataFrame) -> DataFrame:
    """Events of each message pattern in history and in the live feed, its nodes and when it was first seen."""
    columns = [message_pattern(F.col("message_content")).alias("pattern"), "node", "datetime"]
    both = history.select(*columns, F.lit(False).alias("is_live")).union(live.select(*columns, F.lit(True)))
    return both.groupBy("pattern").agg(
        F.count_if(~F.col("is_live")).alias("history_count"),
        F.count_if("is_live").alias("live_count"),
        F.count_distinct("node").alias("nodes"),
        F.min("datetime").alias("first_seen"),
    )


def timed_events(events: DataFrame) -> DataFrame:
    return events.where("node IS NOT NULL AND datetime IS NOT NULL").withColumn("at", F.unix_seconds("datetime"))


def node_reliability(events: DataFrame) -> DataFrame:
    """Failures of each node and the mean hours from the start of one to the next.

    Events are first counted by node and second, then put in order within a
    day; only one row for each day meets in a node's own window, so a node that
    logs a third of all events does not load one task.
    """
    seconds = timed_events(events).where("level = 'FATAL'").groupBy("node", "at").agg(F.count("*").alias("events"))
    day = F.floor(F.col("at") / DAY).alias("day")
    before = F.lag("at").over(Window.partitionBy("node", "day").orderBy("at"))
    later_start = F.when(F.col("at") - F.col("before") > SAME_FAILURE, F.col("at"))
    days = (
        seconds.select("*", day)
        .withColumn("before", before)
        .groupBy("node", "day")
        .agg(
            F.min("at").alias("first"),
            F.max("at").alias("last"),
            F.count(later_start).alias("later_starts"),
            F.max(later_start).alias("latest_start"),
            F.sum("events").alias("events"),
        )
    )
    day_before = F.lag("last").over(Window.partitionBy("node").orderBy("day"))
    opens = F.coalesce(F.col("first") - F.col("day_before") > SAME_FAILURE, F.lit(True))
    nodes = (
        days.withColumn("day_before", day_before)
        .groupBy("node")
        .agg(
            F.sum(F.col("later_starts") + opens.cast("long")).alias("failures"),
            F.sum("events").alias("fatal_events"),
            F.min("first").alias("first"),
            F.max(F.coalesce("latest_start", F.when(opens, F.col("first")))).alias("last"),
        )
    )
    return nodes.select(
        "node",
        "failures",
        "fatal_events",
        F.timestamp_seconds("first").alias("first_failure"),
        F.timestamp_seconds("last").alias("last_failure"),
        F.try_divide((F.col("last") - F.col("first")) / HOUR, F.col("failures") - 1).alias("mean_hours_between"),
    )


def failure_spans(events: DataFrame, gap: float = SAME_FAILURE) -> DataFrame:
    """``node, started, last, events``: each node's events, joined to one failure while at most ``gap`` seconds apart.

    ``events`` has ``node`` and ``at`` in seconds. They are first joined within a
    day, so only one row for each failure of a day meets in a node's own window.
    """

    def joined(spans: DataFrame, keys: list[str]) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("started")
        opens = F.coalesce(F.col("started") - F.lag("last").over(order) > gap, F.lit(True))
        numbered = spans.withColumn("opens", opens.cast("long")).withColumn("number", F.sum("opens").over(order))
        return numbered.groupBy(*keys, "number").agg(
            F.min("started").alias("started"), F.max("last").alias("last"), F.sum("events").alias("events")
        )

    moments = events.groupBy("node", F.col("at").alias("started")).agg(F.count("*").alias("events"))
    days = joined(moments.withColumns({"last": F.col("started"), "day": F.floor(F.col("started") / DAY)}), ["node", "day"])
    return joined(days.drop("number", "day"), ["node"]).drop("number")


def failure_precursors(events: DataFrame) -> DataFrame:
    """For each message pattern, how many of its events a FATAL event on the same node follows within an hour.

    An event at ``t`` is followed if the last FATAL event of its clock hour is
    after ``t``, or the first one of the next hour at most an hour after
    ``t``. So each node needs two times for an hour, and no pairs of events.
    """
    timed = timed_events(events).withColumn("hour", F.floor(F.col("at") / HOUR))
    none = F.lit(None).cast("long")
    own = F.struct(F.col("hour"), F.col("at").alias("last"), none.alias("upcoming"))
    hour_before = F.struct((F.col("hour") - 1).alias("hour"), none.alias("last"), F.col("at").alias("upcoming"))
    fatal = (
        timed.where("level = 'FATAL'")
        .select("node", F.inline(F.array(own, hour_before)))
        .groupBy("node", "hour")
        .agg(F.max("last").alias("last"), F.min("upcoming").alias("upcoming"))
    )
    warnings = timed.where("NOT level <=> 'FATAL'").select(
        "node", "hour", "at", message_pattern(F.col("message_content")).alias("pattern")
    )
    is_followed = (F.col("last") > F.col("at")) | (F.col("upcoming") <= F.col("at") + HOUR)
    counted = (
        warnings.join(fatal, ["node", "hour"], "left")
        .groupBy("pattern")
        .agg(F.count("*").alias("warnings"), F.count_if(is_followed).alias("followed"))
    )
    return counted.withColumn("share", F.col("followed") / F.col("warnings"))
