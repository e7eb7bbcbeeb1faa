"""Named Parquet tables under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path``, a file or a folder.

    A streaming file source treats a plain path as a folder to watch; the
    glob lets a single landed file serve as a source as well.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/{{{name}}}"
