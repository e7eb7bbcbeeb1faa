"""Activity jobs over history, each a function of (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rasflow.operators import active_nodes, activity, rate_changes
from rasflow.plans.history import all_history_events, archive_events, log_events
from rasflow.session import fresh_folder


def alert_flag_frequency(spark: SparkSession, root: str) -> DataFrame:
    """History events per alert flag."""
    return activity.alert_flag_frequency(log_events(spark, root))


def component_level_counts(spark: SparkSession, root: str) -> DataFrame:
    """History events per system component and level, for an operations dashboard."""
    return activity.component_level_counts(log_events(spark, root))


def node_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Half-hour windows in which one node logged at least ten history events."""
    return activity.node_bursts(log_events(spark, root))


def component_rate_changes(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a component began to log lastingly more or less, such as after an upgrade."""
    return rate_changes.component_rate_changes(all_history_events(spark, root))


def active_nodes_by_range(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Distinct nodes over 1, 7, 30 and 365 days, from the daily summaries kept at ``path``."""
    path = path or fresh_folder(spark, "active-nodes")
    active_nodes.add_active_nodes(archive_events(spark, root), path, "archive")
    active_nodes.add_active_nodes(log_events(spark, root), path, "log")
    return active_nodes.active_nodes_by_range(active_nodes.daily_summaries(spark, path))
