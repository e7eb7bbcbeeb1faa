"""Batch jobs over recorded live traffic, each a function of (spark, root).

The live table holds bus records exactly as delivered: payload bytes that
are JSON-quoted or plain, producer retries under new offsets, a few NULL or
cut payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rasflow.functions.parsing import decode_payload, parse_log_lines
from rasflow.operators import quality
from rasflow.session import fresh_folder, use_utc
from rasflow.sources.history import load_path, read_history, write_history
from rasflow.sources.tables import read_table

STREAM_RECORDS = "stream_records"


def records(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, STREAM_RECORDS)


def decoded_lines(recs: DataFrame, encoding: str = "json", keep=("partition", "offset")) -> DataFrame:
    """Record payloads as log lines (column ``line``), with the record's position."""
    return recs.select(*keep, decode_payload(F.col("value"), encoding).alias("line"))


def live_events(recs: DataFrame, encoding: str = "raw", keep=()) -> DataFrame:
    """Events as the speed layer parses them: payload text, no JSON decoding by default."""
    return parse_log_lines(decoded_lines(recs, encoding, keep), column="line", keep=keep)


def decode_stream_records(spark: SparkSession, root: str) -> DataFrame:
    """Payload bytes as log lines, the producer's JSON string quoting removed."""
    return decoded_lines(records(spark, root))


def parse_stream_records(spark: SparkSession, root: str) -> DataFrame:
    """Live records parsed into events after removing JSON quoting, with their position."""
    return live_events(records(spark, root), "json", keep=("partition", "offset"))


def stream_duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    """Payloads delivered more than once, such as producer retries."""
    return quality.duplicate_records(records(spark, root))


def late_event_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of live events that are late, per hour of send time."""
    return quality.late_event_share(live_events(records(spark, root)))


def event_lateness_profile(spark: SparkSession, root: str) -> DataFrame:
    """Hours between send time and event time, over the speed layer's events."""
    return quality.lateness_profile(live_events(records(spark, root)))


#: Stands for the start of a partition in a bus source's starting offsets.
EARLIEST = -2


def resume_offsets(recs: DataFrame, partitions: int = 0) -> DataFrame:
    """Per topic, the first offset of each partition that follows the given records.

    ``offsets`` is JSON in the form a bus source takes as its starting
    offsets, so a new speed job can begin exactly where these records end. The
    source wants every partition named: those without records, up to the
    highest seen or to ``partitions`` in all, start at their beginning.
    """
    ends = recs.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
    last = F.greatest(F.max("partition"), F.lit(partitions - 1))
    topics = ends.groupBy("topic").agg(last.alias("last"))
    every = topics.select("topic", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("partition"))
    nxt = every.join(ends, ["topic", "partition"], "left").fillna(EARLIEST, ["next_offset"])
    return nxt.groupBy("topic").agg(
        F.to_json(
            F.map_from_entries(
                F.collect_list(F.struct(F.col("partition").cast("string"), F.col("next_offset")))
            )
        ).alias("offsets")
    )


def fold_into_history(recs: DataFrame, history_path: str, offsets_path: str, load: str) -> DataFrame:
    """Add the live layer's events to the history table and record where live ends.

    The rows are the events exactly as the speed layer counted them
    (payload text parsed without JSON decoding), so batch counts over the
    grown history equal the exact merge of both layers. The speed layer
    then restarts with a new store and checkpoint from ``offsets_path``.

    ``load`` names this fold. If it stops midway, run it again under the same
    name: what the first try added is replaced. Every later fold needs a name
    of its own. Returns the events as stored.
    """
    write_history(live_events(recs), history_path, load)
    resume_offsets(recs).write.mode("overwrite").json(offsets_path)
    return read_history(recs.sparkSession, load_path(history_path, load))


def fold_live_into_history(spark: SparkSession, root: str, path: str | None = None, load: str = "live") -> DataFrame:
    """Move the recorded live events into the history table at ``path``; returns the moved rows.

    Without a path they go to a new shared folder. The offsets at which the
    live layer resumes are written beside the table.
    """
    path = path or f"{fresh_folder(spark, 'fold')}/events"
    return fold_into_history(records(spark, root), path, f"{path.rstrip('/')}_resume_offsets", load)
