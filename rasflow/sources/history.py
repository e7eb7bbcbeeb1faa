"""The typed history table: events partitioned by load and by month of event time.

A load is what one job brought in under one name. Writing it again replaces
it and leaves all other loads as they are, so any job can be retried.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rasflow.schema import EVENT_COLUMNS, EVENT_SCHEMA

HISTORY_PARTITION = "event_month"
HISTORY_SCHEMA = T.StructType([*EVENT_SCHEMA.fields, T.StructField(HISTORY_PARTITION, T.StringType())])


ARCHIVE_LOAD = "archive"


def load_path(path: str, load: str) -> str:
    """Where a load lies in the history table at ``path``."""
    if not re.fullmatch(r"[A-Za-z0-9._-]+", load):
        raise ValueError(f"a load is named with letters, digits, '.', '_' and '-', not {load!r}")
    return f"{path.rstrip('/')}/load={load}"


def write_history(events: DataFrame, path: str, load: str = ARCHIVE_LOAD) -> None:
    """Write events as one load of the history table, in place of what that load held before.

    Events without a time share one partition.

    There is no shuffle before the write: logs are written in time order,
    so each input split spans few months and each task writes few files,
    while a shuffle by month would move the whole history and put a busy
    month in one task.
    """
    (
        events.select(*EVENT_COLUMNS, F.date_format("datetime", "yyyy-MM").alias(HISTORY_PARTITION))
        .write.mode("overwrite")
        .partitionBy(HISTORY_PARTITION)
        .parquet(load_path(path, load))
    )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The history table's events, in the nine event columns."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(path).select(*EVENT_COLUMNS)
