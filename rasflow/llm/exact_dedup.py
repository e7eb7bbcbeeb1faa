"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest, with one row for each
distinct text ever seen. A new load is reduced to one row per digest, those
that the index has already are taken out by an anti-join on the bucketed
column, and the rest is appended. Texts themselves are never shuffled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rasflow.llm.tables import BLANKS, id_or_last, id_or_null, rows_with_keys, stored
from rasflow.session import fresh_folder
from rasflow.sources.tables import read_table


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with every run of blanks as one space; null counts as empty."""
    runs = f"[{BLANKS}]{{2,}}|[\\x09-\\x0D]"
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), runs, " "), 256)


class DigestIndex:
    """The texts seen so far: ``digest, first_id``, bucketed and sorted by digest at ``path``.

    ``buckets`` must stay the same for the life of an index; pick it so that a
    bucket of 40-byte rows fits a task at the size the corpus will reach.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 32):
        self.spark = spark
        self.buckets = buckets
        self.table = f"digest_index_{uuid.uuid4().hex[:12]}"
        location = path.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {self.table} (digest BINARY, first_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{location}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, groups: DataFrame) -> None:
        """Append the rows of ``groups`` (``digest, first_id``) whose digest is new."""
        fresh = groups.join(self.read(), "digest", "left_anti").select("digest", "first_id")
        (
            fresh.repartition(self.buckets, "digest")
            .write.bucketBy(self.buckets, "digest")
            .sortBy("digest")
            .format("parquet")
            .mode("append")
            .saveAsTable(self.table)
        )


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Tell for every row of ``docs`` which document keeps its text, and add new texts to ``index``.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Of equal texts
    in one load the smallest ``doc_id`` stays, unless an earlier load brought
    the text: then that document does. ``group_size`` counts the rows of this
    load. A null ``doc_id`` comes after all others; rows that repeat both id
    and text are all marked as kept. Adding a load again changes nothing. An
    empty table gives an empty result.
    """
    digests = stored(
        docs.select(id_or_last(F.col("doc_id")).alias("id"), F.unhex(text_digest(F.col("text"))).alias("digest")),
        "digests",
    )
    groups = digests.groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("group_size"))
    index.add(groups)
    # Stored, so that a digest with very many rows can be split over tasks in the last join.
    keepers = stored(groups.drop("first_id").join(index.read(), "digest"), "keepers")
    return digests.join(keepers, "digest").select(
        id_or_null(F.col("id")).alias("doc_id"),
        id_or_null(F.col("first_id")).alias("keep_id"),
        "group_size",
        (F.col("id") == F.col("first_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """``docs`` with one row for each text, none for texts that an earlier load brought."""
    kept = deduplicate(docs, index).filter("kept").select(id_or_last(F.col("doc_id")), "text_sha256")
    return rows_with_keys(docs, [id_or_last(F.col("doc_id")), text_digest(F.col("text"))], kept)


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in a new shared folder."""
    return DigestIndex(spark, fresh_folder(spark, "digest-index"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which of the documents below ``root`` have equal texts, and which one of them stays."""
    return deduplicate(read_table(spark, root, "documents"), new_index(spark))
