"""Plain text logs: one event per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


# Lines end at a line feed only; a carriage return is part of the line.
LINE_END = "\n"


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``, column ``value``."""
    return spark.read.option("lineSep", LINE_END).text(path)


def append_log_text(lines: DataFrame, path: str) -> None:
    """Append newline-terminated lines (column ``value``) to a text log folder."""
    lines.select("value").write.mode("append").option("lineSep", LINE_END).text(path)
