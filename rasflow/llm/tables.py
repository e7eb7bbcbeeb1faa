"""Steps that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rasflow.session import fresh_folder

#: Blanks between words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"\x20\x09-\x0D"
LAST_ID = (1 << 63) - 1


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a rerun of
    everything before.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def id_or_last(doc_id: Column) -> Column:
    """``doc_id`` for ordering and joining, with null behind every other id."""
    return F.coalesce(doc_id.cast("long"), F.lit(LAST_ID))


def id_or_null(key: Column) -> Column:
    """The inverse of :func:`id_or_last`."""
    return F.nullif(key, F.lit(LAST_ID))


def text_key(text: Column) -> Column:
    """With the document's id, this tells rows apart that share the id."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def rows_with_keys(docs: DataFrame, keys: list[Column], chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``keys`` are in ``chosen``, one row for each.

    ``chosen`` holds each key once, in its first columns; its further columns
    are added and must have names that ``docs`` lacks. The texts are shuffled
    once: rows that repeat a key are dropped in the order and partitioning
    that the join has left.
    """
    names = [unused_name(docs, f"key_{i}") for i in range(len(keys))]
    more = chosen.columns[len(keys) :]
    keyed = docs.withColumns(dict(zip(names, keys, strict=True)))
    kept = keyed.join(chosen.toDF(*names, *more), names).dropDuplicates(names)
    return kept.select(*(f"`{c}`" for c in [*docs.columns, *more]))


def with_positions(rows: DataFrame, group: str, order: list[str], position: str) -> DataFrame:
    """Number the rows of every group from 1 in the given order, however large a group is.

    Rows are range-partitioned into chunks, counted by chunk, and numbered
    inside their chunk from where the chunks before it end. ``group`` must
    not hold nulls; columns named ``chunk`` and ``before`` are used inside.
    """
    ranged = rows.repartitionByRange(group, *order).withColumn("chunk", F.spark_partition_id())
    chunks = stored(ranged, "chunks")
    earlier = Window.partitionBy(group).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        chunks.groupBy(group, "chunk")
        .count()
        .select(group, "chunk", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    )
    inside = Window.partitionBy(group, "chunk").orderBy(*order)
    return (
        chunks.withColumn(position, F.row_number().over(inside))
        .join(starts, [group, "chunk"])
        .withColumn(position, F.col(position) + F.col("before"))
        .drop("chunk", "before")
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from all training, to measure a model on; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def one_label(labels: DataFrame, name: str) -> DataFrame:
    """``doc_id, label`` for the documents whose rows in ``labels`` agree on one value of ``name``, 0 or 1."""
    found = labels.filter(f"doc_id IS NOT NULL AND {name} IN (0, 1)").groupBy("doc_id")
    both = found.agg(F.min(name).alias("label"), F.max(name).alias("other"))
    return both.filter("label = other").select(F.col("doc_id").cast("long"), F.col("label").cast("int"))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """``doc_id, text, label`` of up to ``most`` documents of either label, picked by hash.

    ``labels`` comes from :func:`one_label`. The picked ids are few enough to be
    sent to every task, so no text is shuffled.
    """
    order = F.xxhash64("doc_id")
    picked = [labels.filter(f"label = {x}").orderBy(order, "doc_id").limit(most) for x in (0, 1)]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(picked[0].union(picked[1])), "doc_id")
