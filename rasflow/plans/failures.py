"""Failure questions over all history, each a function of (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rasflow.operators import failures, outages, sequences
from rasflow.plans.history import all_history_events
from rasflow.plans.live import parse_stream_records


def message_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Message patterns in history and in the live feed; those with no history are new."""
    return failures.message_patterns(all_history_events(spark, root), parse_stream_records(spark, root))


def node_reliability(spark: SparkSession, root: str) -> DataFrame:
    """Failures per node and the mean time between them."""
    return failures.node_reliability(all_history_events(spark, root))


def failure_precursors(spark: SparkSession, root: str) -> DataFrame:
    """How often a FATAL event follows each kind of message on the same node within an hour."""
    return failures.failure_precursors(all_history_events(spark, root))


def midplane_outages(spark: SparkSession, root: str) -> DataFrame:
    """Outages of neighbouring nodes, with the node where each began, for repair crews."""
    return outages.midplane_outages(all_history_events(spark, root))


def nodes_failing_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of nodes that repeatedly fail at the same time, to trace shared power, cooling or links."""
    return outages.nodes_failing_together(all_history_events(spark, root))


def failure_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Sequences of warnings that often come before a node fails, as patterns to watch for."""
    return sequences.failure_sequences(all_history_events(spark, root))
