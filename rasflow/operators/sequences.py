"""Sequences of warnings that often come before a node fails."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rasflow.operators.failures import HOUR, failure_spans, message_pattern, timed_events
from rasflow.session import fresh_folder

LEAST_FAILURES = 5
#: A sequence must come before one in this many of the failures that any warning precedes.
ONE_IN = 20
#: A node's warnings and failures are matched within slots of this many seconds.
SLOT = 4 * HOUR


def warnings_before_failures(events: DataFrame) -> DataFrame:
    """``node, started, kinds``: the kinds of warning in the hour before each failure that has any.

    ``kinds`` holds each ``pattern`` with its ``times``, the distinct seconds of
    that hour in order, so there are never more than 3,600, however many
    warnings a node logs. A warning also goes to the slot in which its hour ends.
    So all warnings of a failure are in its slot, and they are gathered where
    they were matched: a warning before many failures is not sent once for each.
    """
    logged = timed_events(events)
    slot = lambda at: F.floor(at / SLOT)
    spans = failure_spans(logged.where("level = 'FATAL'").select("node", "at"))
    failures = spans.select("node", "started", slot(F.col("started")).alias("slot"))
    slots = F.array_distinct(F.array(slot(F.col("at")), slot(F.col("at") + HOUR)))
    warnings = (
        logged.where("NOT level <=> 'FATAL'")
        .select("node", "at", message_pattern(F.col("message_content")).alias("pattern"))
        .distinct()
        .select("*", F.explode(slots).alias("slot"))
    )
    ahead = F.col("started") - F.col("at")
    failure = ["node", "slot", "started"]
    return (
        warnings.join(failures.hint("merge"), ["node", "slot"])
        .where((ahead > 0) & (ahead <= HOUR))
        .groupBy(*failure, "pattern")
        .agg(F.array_sort(F.collect_list((HOUR - ahead).cast("int"))).alias("times"))
        .groupBy(*failure)
        .agg(F.collect_list(F.struct("pattern", "times")).alias("kinds"))
        .drop("slot")
    )


def failure_sequences(events: DataFrame, least: int = LEAST_FAILURES, one_in: int = ONE_IN) -> DataFrame:
    """Two or three kinds of warning, in order, that precede at least ``least`` failures and one in ``one_in`` of them.

    A sequence can only be frequent if every part of it is. So single kinds are
    counted first, then pairs of frequent kinds, then pairs that go on to a
    third kind. Each failure is one row that holds all its warnings, so its
    sequences are found within the row and only their counts are shuffled. The
    frequent kinds and pairs are sent to all tasks: there are at most ``one_in``
    times as many as a failure has on average.
    """
    spark = events.sparkSession

    def stored(rows: DataFrame, purpose: str) -> DataFrame:
        folder = fresh_folder(spark, purpose)
        rows.write.parquet(folder)
        return spark.read.schema(rows.schema).parquet(folder)

    found = stored(warnings_before_failures(events).select("kinds"), "warnings-before-failures")
    number = found.count()

    def frequent(rows: DataFrame, *kinds: str) -> DataFrame:
        counted = rows.groupBy(*kinds).agg(F.count("*").alias("failures"))
        return counted.where((F.col("failures") >= least) & (F.col("failures") * one_in >= number))

    # Frequent kinds go by their place in this one list, which is quicker to count than text.
    patterns = frequent(found.select(F.explode("kinds.pattern").alias("pattern")), "pattern")
    patterns = stored(patterns.agg(F.array_sort(F.collect_list("pattern")).alias("patterns")), "frequent-warnings")
    place = lambda kind: F.struct(F.array_position("patterns", kind["pattern"]).alias("kind"), kind["times"].alias("times"))
    kinds = found.crossJoin(F.broadcast(patterns)).select(F.filter(F.transform("kinds", place), lambda k: k["kind"] > 0).alias("kinds"))

    begins = F.transform("kinds", lambda k: F.struct(k["kind"].alias("kind"), k["times"][0].alias("begin")))
    ends = F.transform("kinds", lambda k: F.struct(k["kind"].alias("kind"), F.element_at(k["times"], -1).alias("end")))
    two = (
        kinds.select(F.inline("kinds").alias("second", "times"), begins.alias("begins"), ends.alias("ends"))
        .select("second", "times", "ends", F.inline("begins").alias("first", "begin"))
        .where(F.col("begin") < F.element_at("times", -1))
    )
    pairs = stored(frequent(two, "first", "second"), "frequent-pairs")
    reached = F.array_min(F.filter("times", lambda t: t > F.col("begin")))
    three = (
        two.join(F.broadcast(pairs.select("first", "second")), ["first", "second"])
        .select("first", "second", reached.alias("reached"), "ends")
        .select("first", "second", "reached", F.inline("ends").alias("third", "end"))
        .where("reached < end")
        .join(F.broadcast(pairs.select(F.col("first").alias("second"), F.col("second").alias("third"))), ["second", "third"])
    )
    every = pairs.withColumn("third", F.lit(None).cast("long")).unionByName(frequent(three, "first", "second", "third"))

    def pattern(kind: str) -> Column:
        return F.get("patterns", F.col(kind) - 1).alias(kind)

    named = every.crossJoin(F.broadcast(patterns)).select(pattern("first"), pattern("second"), pattern("third"), "failures")
    return named.withColumn("share", F.col("failures") / F.lit(number))
