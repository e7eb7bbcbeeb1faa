"""Live log records in the message-bus layout.

The live log arrives as keyed byte records with their topic, partition,
offset and producer time. The same frames come from a bus subscription
(format ``kafka``) or from landed record files, so every job can replay
recorded traffic exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rasflow.functions.rendering import json_quote
from rasflow.schema import RECORD_SCHEMA
from rasflow.sources.tables import exact_glob

RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]


def _bus_layout(df: DataFrame) -> DataFrame:
    if "timestampType" in df.columns:
        df = df.withColumnRenamed("timestampType", "timestamp_type")
    return df.select(*RECORD_COLUMNS)


def read_log_stream(
    spark: SparkSession,
    path: str | None = None,
    source: str = "parquet",
    **options: str,
) -> DataFrame:
    """Subscribe to live records.

    ``source='kafka'`` reads a bus topic; pass ``subscribe`` and
    ``kafka.bootstrap.servers`` (and ``startingOffsets`` to resume from a
    known position). ``source='text'`` follows a folder of growing text
    logs, one record per line with no bus position. Any other file format
    reads records landed under ``path``.
    """
    reader = spark.readStream.format(source).options(**options)
    if source == "kafka":
        return _bus_layout(reader.load())
    if path is None:
        raise ValueError("a file source needs a path")
    if source == "text":
        lines = reader.option("lineSep", "\n").load(exact_glob(path))
        return lines.select(
            *[
                (F.col("value").cast("binary") if f.name == "value" else F.lit(None).cast(f.dataType)).alias(f.name)
                for f in RECORD_SCHEMA.fields
            ]
        )
    return reader.schema(RECORD_SCHEMA).load(exact_glob(path))


def publish_log_lines(lines: DataFrame, sink: str | None = None, topic: str = "ras-live", **options: str) -> DataFrame:
    """Payloads for the live topic: each line JSON-quoted, UTF-8, keyless.

    Returns the ``key, value`` frame. With ``sink='kafka'`` it is also sent
    to ``topic``; with a file format it is appended under ``options['path']``.
    """
    payloads = lines.select(
        F.lit(None).cast("binary").alias("key"),
        json_quote(F.col("value")).alias("value"),
    )
    if sink == "kafka":
        payloads.write.format("kafka").option("topic", topic).options(**options).save()
    elif sink is not None:
        payloads.withColumn("topic", F.lit(topic)).write.format(sink).mode("append").options(**options).save()
    return payloads
