"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words. All its documents are due the
same expected number of copies, target over size. Those expectations are
summed up along the source, a random offset is added, and a document is taken
once for every whole number that its stretch of the sum crosses. Documents are
summed in order of length, which holds the words taken within one document's
length of the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rasflow.llm.tables import (
    BLANKS,
    id_or_last,
    id_or_null,
    rows_with_keys,
    stored,
    text_key,
    unused_name,
    with_positions,
)
from rasflow.sources.tables import read_table

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3


def word_count(text: Column) -> Column:
    """Number of words between blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{BLANKS}]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Words that the mix should take of each source: ``source_key, source_size, target``.

    ``sizes`` has ``source_key, source, source_size``. Sources in code point
    order, null last, weigh ``weights`` in turn. They share the sum of all
    sizes by weight; none gets more than ``most`` times its size, and what is
    over is shared again among the others.
    """
    ordered = with_positions(
        sizes.withColumns({"all": F.lit(0), "missing": F.col("source").isNull()}), "all", ["missing", "source"], "place"
    )
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    weighed = stored(ordered.select("source_key", "source_size", turn.alias("weight")), "source-weights")
    cap = most * F.col("source_size")
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, None
    while True:
        above = cap <= F.lit(level) * F.col("weight")
        sums = weighed.agg(
            F.coalesce(F.sum(F.when(above, cap)), F.lit(0)), F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0))
        ).first()
        if tuple(sums) == full or not sums[1]:
            break
        full = tuple(sums)
        level = (total - sums[0]) / sums[1]
    target = F.least(cap.cast("double"), F.lit(float(level)) * F.col("weight"))
    return weighed.select("source_key", "source_size", target.alias("target"))


def copies_taken(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 17
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, size, source_size, target, taken, copies, text_key``:
    ``taken`` is ``copies`` times ``size``, the document's words. Null texts
    have size 0, a null source is a source of its own, and rows that repeat are
    documents of their own. The same documents and ``seed`` give the same mix.
    """
    sized = stored(
        docs.select(
            id_or_last(F.col("doc_id")).alias("id"),
            "source",
            F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source_key"),
            word_count(F.col("text")).alias("size"),
            text_key(F.col("text")).alias("text_key"),
        ),
        "sizes",
    )
    sources = sized.groupBy("source_key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, most)
    mixed = sized.drop("source").withColumn("shuffled", F.xxhash64("id", F.lit(seed)))
    placed = with_positions(mixed, "source_key", ["size", "shuffled", "id", "text_key"], "place")
    share = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    steps = 1 << 20
    offset = F.pmod(F.xxhash64("source_key", F.lit(seed)), F.lit(steps)) / steps
    crossed = F.floor(F.col("place") * share + offset) - F.floor((F.col("place") - 1) * share + offset)
    return (
        placed.join(targets, "source_key")
        .withColumn("copies", crossed)
        .select(
            id_or_null(F.col("id")).alias("doc_id"),
            "size",
            "source_size",
            "target",
            (F.col("copies") * F.col("size")).alias("taken"),
            "copies",
            "text_key",
        )
    )


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 17) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, numbered in column ``copy``.

    If ``docs`` has a column of that name, underscores are put before the new
    one. Rows that repeat both id and text come out as copies of one row.
    """
    copies, copy = unused_name(docs, "copies"), unused_name(docs, "copy")
    taken = (
        copies_taken(docs, weights, most, seed)
        .groupBy(id_or_last(F.col("doc_id")).alias("id"), "text_key")
        .agg(F.sum("copies").cast("int").alias(copies))
        .filter(F.col(copies) > 0)
    )
    once = rows_with_keys(docs, [id_or_last(F.col("doc_id")), text_key(F.col("text"))], taken)
    return once.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies)))).drop(copies)


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document below ``root``."""
    return copies_taken(read_table(spark, root, "documents"))
