"""The view store: named result tables of one layer.

A store is a Spark data source format, a base location and options. The
batch layer replaces whole views; the speed layer adds one snapshot per
micro-batch, tagged with its epoch, and rewriting an epoch replaces that
epoch's rows instead of adding them twice.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


@dataclass(frozen=True)
class ViewStore:
    root: str
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def layer(self, name: str) -> ViewStore:
        """The store of one layer (``batch``, ``speed``...) under this one."""
        return ViewStore(self.path(name), self.format, dict(self.options))

    def _writer(self, df: DataFrame):
        return df.write.format(self.format).options(**self.options)

    def write_view(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> None:
        """Replace the view ``name`` with ``df``."""
        self._writer(df).mode("overwrite").partitionBy(*partition_by).save(self.path(name))

    def read_view(
        self, spark: SparkSession, name: str, schema: StructType | None = None, limit: int | None = None
    ) -> DataFrame:
        """A stored view; with ``limit``, its first rows in stored ``position`` order."""
        reader = spark.read.format(self.format).options(**self.options)
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.load(self.path(name))
        if limit is not None:
            df = df.orderBy("position").limit(limit)
        return df

    def append_snapshot(self, df: DataFrame, epoch_id: int, name: str) -> None:
        """Add one micro-batch's result to the view's history.

        The rows land in partition ``epoch_id``; a retried epoch overwrites
        only its own partition, so snapshots are never duplicated.
        """
        self.replace_epochs(df.withColumn("epoch_id", F.lit(epoch_id).cast("bigint")), name)

    def replace_epochs(self, df: DataFrame, name: str) -> None:
        """Write the snapshots of several epochs (``df`` has ``epoch_id``), each in place of what its epoch held."""
        (
            self._writer(df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("epoch_id")
            .save(self.path(name))
        )

    def write_snapshots(self, df: DataFrame, name: str) -> None:
        """Replace a view's whole snapshot history at once (``df`` has ``epoch_id``).

        Used when a replay recomputes every epoch: the history is one table
        with an ``epoch_id`` column rather than one folder per epoch.
        """
        self._writer(df).mode("overwrite").save(self.path(name))

    def overwrite_snapshot(self, df: DataFrame, epoch_id: int, name: str) -> None:
        """Keep only the newest micro-batch's result in the view."""
        tagged = df.withColumn("epoch_id", F.lit(epoch_id).cast("bigint"))
        self._writer(tagged).mode("overwrite").save(self.path(name))

    def read_snapshots(self, spark: SparkSession, name: str, schema: StructType) -> DataFrame:
        """Every stored snapshot of a speed view, with a BIGINT ``epoch_id``.

        ``schema`` is the view's own schema; it is given so that a view whose
        snapshots were all empty still reads as an empty frame.
        """
        full = StructType([*schema.fields, StructField("epoch_id", LongType())])
        df = self.read_view(spark, name, full)
        return df.withColumn("epoch_id", F.col("epoch_id").cast("bigint"))
