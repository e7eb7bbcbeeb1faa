"""Live tables that set unusable records apart.

``start_clean_events`` turns the bus records into a typed event table without
producer retries. ``start_hourly_levels`` keeps event counts per hour and level.
Each runs two queries: one for the result, one for the records it leaves out.
Both continue from their checkpoints after a restart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rasflow.functions.parsing import decode_payload, parse_log_lines
from rasflow.schema import EVENT_COLUMNS
from rasflow.sources.store import ViewStore
from rasflow.streaming.speed import DEPLOYED_TRIGGER, SnapshotWriter

CLEAN_EVENTS = "clean_events"
BROKEN_RECORDS = "broken_records"
HOURLY_LEVELS = "hourly_levels"
UNCOUNTED_EVENTS = "uncounted_events"

#: Event columns that a whole event has.
NEEDED = ("timestamp", "date", "node", "datetime", "message_type", "system_component", "level")
MOST_HOURS_LATE = 48


def with_lines(records: DataFrame) -> DataFrame:
    """Events of the records, with each record's position, payload, line and send time."""
    lines = records.select(
        "partition", "offset", "value", F.col("timestamp").alias("sent_at"), decode_payload(F.col("value"), "json").alias("line")
    )
    return parse_log_lines(lines, column="line", keep=lines.columns)


def is_broken() -> Column:
    """Whether a record has no payload, one cut inside its quotes, or one that lacks a field."""
    missing = F.lit(False)
    for name in NEEDED:
        missing = missing | F.col(name).isNull()
    return F.col("value").isNull() | F.col("line").startswith('"') | missing


def with_broken(rows: DataFrame) -> DataFrame:
    """Rows of :func:`with_lines` with a flag ``broken``, for filters.

    The flag is a generated column, below which Spark pushes no filter on it.
    A filter on :func:`is_broken` would go down to the records and decode and
    split each payload again for every field that it looks at.
    """
    return rows.select("*", F.explode(F.array(is_broken())).alias("broken"))


def is_counted() -> Column:
    """Whether an event has a time, and one at most 48 hours older than its record."""
    oldest = F.col("sent_at") - F.expr(f"INTERVAL {MOST_HOURS_LATE} HOURS")
    return F.coalesce(F.col("datetime") >= oldest, F.lit(False))


def _append(rows: DataFrame, store: ViewStore, name: str, checkpoint_root: str, trigger: dict | None) -> StreamingQuery:
    """Append rows to a table; the file sink's log keeps a retried batch from adding them twice."""
    return (
        rows.writeStream.format("parquet")
        .option("path", store.path(name))
        .option("checkpointLocation", f"{checkpoint_root}/{name}")
        .trigger(**(trigger or DEPLOYED_TRIGGER))
        .start()
    )


def start_clean_events(
    records: DataFrame, store: ViewStore, checkpoint_root: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Write each distinct line once to ``clean_events`` and broken records to ``broken_records``.

    A retry may come at any time later, so the state keeps a digest of every
    line seen; use :data:`rasflow.session.LARGE_STATE_CONF` for long runs.
    """
    rows = with_broken(with_lines(records))
    whole = rows.where("NOT broken").withColumn("digest", F.sha2("line", 256))
    clean = whole.select("digest", *EVENT_COLUMNS).dropDuplicates(["digest"]).select(*EVENT_COLUMNS)
    broken = rows.where("broken").select("partition", "offset", "value")
    return [
        _append(clean, store, CLEAN_EVENTS, checkpoint_root, trigger),
        _append(broken, store, BROKEN_RECORDS, checkpoint_root, trigger),
    ]


def start_hourly_levels(
    records: DataFrame, store: ViewStore, checkpoint_root: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Keep ``hour, level, count`` of event time in ``hourly_levels``, adding the counts that changed per epoch.

    Events without a time, or over 48 hours older than their record, go to
    ``uncounted_events``. That is decided by the record alone and not by a
    watermark, which one node clock running ahead would move for all others.
    """
    rows = with_lines(records)
    hours = rows.where(is_counted()).groupBy(F.date_trunc("hour", "datetime").alias("hour"), "level").count()
    kept = (
        hours.writeStream.outputMode("update")
        .foreachBatch(SnapshotWriter(store, HOURLY_LEVELS))
        .option("checkpointLocation", f"{checkpoint_root}/{HOURLY_LEVELS}")
        .trigger(**(trigger or DEPLOYED_TRIGGER))
        .start()
    )
    apart = rows.where(~is_counted()).select("partition", "offset", "sent_at", *EVENT_COLUMNS)
    return [kept, _append(apart, store, UNCOUNTED_EVENTS, checkpoint_root, trigger)]
