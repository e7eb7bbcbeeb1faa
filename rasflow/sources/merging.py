"""Merging the many small snapshots of a speed view while its stream goes on.

Each micro-batch leaves a folder of its own, ``<view>/epoch_id=<e>``. Once a
later epoch is there, an epoch is closed, and closed epochs are merged into
blocks, ``<view>_merged/block=<name>``. A block takes in the blocks before it
that are no larger, so there are few of them and a row is seldom rewritten.

The newest list of blocks, ``<view>_merged/list=<n>``, says what holds: readers
take the blocks on it, and small folders only of later epochs. A list is one
file, so it changes from one moment to the next. What it has replaced stays
until the next merge, for readers that began before. A merge that stops halfway
leaves a block on no list.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rasflow.sources.store import ViewStore

BLOCKS = "block string, through long, rows long"
ROWS_PER_FILE = 5_000_000


def _folder(spark: SparkSession, path: str):
    """A folder and its file system, which may be any that Spark can write to."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def numbers_of(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """The numbers after ``prefix`` in the names of the folders at ``path``, ascending."""
    folder, files = _folder(spark, path)
    if not files.exists(folder):
        return []
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return sorted(int(n[len(prefix) :]) for n in names if n.startswith(prefix) and n[len(prefix) :].isdigit())


def merged_blocks(spark: SparkSession, store: ViewStore, name: str) -> tuple[int, list]:
    """The number of the newest list of blocks, 0 if there is none, and its rows in order of epochs."""
    lists = numbers_of(spark, store.path(f"{name}_merged"), "list=")
    if not lists:
        return 0, []
    found = spark.read.schema(BLOCKS).parquet(store.path(f"{name}_merged/list={lists[-1]}")).collect()
    return lists[-1], sorted(found, key=lambda b: b.through)


def read_merged(spark: SparkSession, store: ViewStore, name: str, schema: StructType) -> DataFrame:
    """Every snapshot of a view with its ``epoch_id``, each row once, merged or not; ``schema`` is the view's own."""
    blocks = merged_blocks(spark, store, name)[1]
    small = store.read_snapshots(spark, name, schema)
    if not blocks:
        return small
    full = StructType([*schema.fields, StructField("epoch_id", LongType())])
    merged = spark.read.schema(full).parquet(*(store.path(f"{name}_merged/{b.block}") for b in blocks))
    return merged.unionByName(small.where(F.col("epoch_id") > blocks[-1].through))


@dataclass
class MergingWriter:
    """Stores each micro-batch's result under its epoch, and merges closed epochs after every ``merge_after`` of them.

    It removes what has been merged if it has written it itself. Small folders
    of an earlier run are merged as well and stay, but nobody reads them.
    """

    store: ViewStore
    name: str
    merge_after: int = 60
    written: dict[int, str] = field(default_factory=dict)
    made: set[str] = field(default_factory=set)
    replaced: list[str] = field(default_factory=list)

    def __call__(self, df: DataFrame, epoch_id: int) -> None:
        self.store.append_snapshot(df, epoch_id, self.name)
        self.remember([epoch_id])
        if len(self.written) > self.merge_after:
            self.merge(df.sparkSession, df.schema)

    def remember(self, epochs: list[int]) -> None:
        """Take note of epochs that this run has written."""
        self.written |= {e: self.store.path(f"{self.name}/epoch_id={e}") for e in epochs}

    def merge(self, spark: SparkSession, schema: StructType) -> None:
        """Merge all closed epochs; ``schema`` is the view's own."""
        self._remove(spark)
        number, blocks = merged_blocks(spark, self.store, self.name)
        through = blocks[-1].through if blocks else -1
        epochs = [e for e in numbers_of(spark, self.store.path(self.name), "epoch_id=") if e > through]
        if len(epochs) < 2:
            return
        last = epochs[-2]
        rows = self.store.read_snapshots(spark, self.name, schema).where(F.col("epoch_id").between(through + 1, last))
        count, old = rows.count(), []
        while blocks and blocks[-1].rows <= count:
            old.append(blocks.pop())
            count += old[-1].rows
        for block in old:
            full = StructType([*schema.fields, StructField("epoch_id", LongType())])
            rows = rows.unionByName(spark.read.schema(full).parquet(self._merged(block.block)))
        block = f"block={uuid.uuid4().hex[:12]}"
        rows.coalesce(1 + count // ROWS_PER_FILE).write.parquet(self._merged(block))
        listed = spark.createDataFrame([*map(tuple, blocks), (block, last, count)], BLOCKS).coalesce(1)
        listed.write.parquet(self._merged(f"list={number + 1}"))
        self.made |= {self._merged(block), self._merged(f"list={number + 1}")}
        gone = [self._merged(x) for x in (*(b.block for b in old), f"list={number}")]
        self.replaced = [x for x in gone if x in self.made] + [self.written.pop(e) for e in sorted(self.written) if e <= last]

    def _merged(self, part: str) -> str:
        return self.store.path(f"{self.name}_merged/{part}")

    def _remove(self, spark: SparkSession) -> None:
        """Remove what the merge before the last has left for its readers, all of it written by this object."""
        for path in self.replaced:
            folder, files = _folder(spark, path)
            files.delete(folder, True)
            self.made.discard(path)
        self.replaced = []
