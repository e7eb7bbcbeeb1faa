"""Near-duplicate documents by SimHash, found with anchor points.

A fingerprint has 64 bits, cut into three parts of about 21. Two fingerprints
that differ in at most 4 bits differ in at most 1 bit in the first part or the
second, or not at all in the third: otherwise they would differ in 2 + 2 + 1.
Within a part, the code words of a [15, 11] Hamming code, with the other bits
free, are the anchors, and every value has its own, at most 1 bit away. A
fingerprint is placed at its own anchor and at those of all values as near as
the part asks for, as far as they come before its own. So two near fingerprints
meet at the first of their own anchors. They are compared there, and only
enough links to connect each group leave the comparison.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rasflow.llm.components import connected_components
from rasflow.llm.tables import id_or_last, id_or_null, rows_with_keys, stored, text_key
from rasflow.sources.tables import read_table

SHINGLE = 4
DISTANCE = 4
SEED = 42
#: First bit and width of each part of a fingerprint.
PARTS = ((0, 21), (21, 21), (42, 22))
CODE_BITS = 15
MOST_DISTANCE = 8
#: Anchors with more fingerprints than this are compared in several cells.
CELL_ROWS = 20_000
#: Groups up to this size are compared all at once, larger ones by walking through their links.
SMALL_GROUP = 64


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of the text's word shingles, repeats included, as a signed 64-bit number.

    A bit is set if it is set in more than half of the shingles' hashes. A text
    of fewer words is one shingle; a null text or one without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle))))) or [b" ".join(words)]
    hashes = b"".join(map(xxhash.xxh64_digest, shingles, itertools.repeat(SEED)))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 19):
        bits = np.unpackbits(np.frombuffer(hashes[at : at + (1 << 19)], np.uint8)).reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(counts * 2 > len(shingles)).tobytes(), "big", signed=True)


def document_fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``id, text_key, print`` for every row of ``docs``."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x.as_py(), shingle) for x in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(found, pa.int64())], ["id", "text_key", "print"])

    rows = docs.select(
        id_or_last(F.col("doc_id")).alias("id"), text_key(F.col("text")).alias("text_key"), F.col("text").cast("string")
    )
    return rows.mapInArrow(prints, "id long, text_key long, print long")


def _to_anchor(value: int) -> int:
    """The change that turns a value into its own anchor: the code bit that its syndrome names, or none."""
    syndrome = 0
    for b in range(CODE_BITS):
        syndrome ^= b + 1 if value >> b & 1 else 0
    return 1 << syndrome - 1 if syndrome else 0


def _flips(distance: int) -> list[tuple[int, int, int, int]]:
    """``part, syndrome, own, flip``: the changes that turn a value with that syndrome into its own anchor and into those of near values."""
    rows = []
    for part, (_, width) in enumerate(PARTS):
        # The shares of all parts add up to ``distance - 2``; a part with a negative share isn't needed.
        share = (distance - part) // len(PARTS)
        near = [sum(1 << b for b in bits) for n in range(share + 1) for bits in itertools.combinations(range(width), n)]
        for syndrome in range(CODE_BITS + 1):
            own = 1 << syndrome - 1 if syndrome else 0
            rows += [(part, syndrome, own, flip) for flip in {x ^ _to_anchor(own ^ x) for x in near}]
    return rows


def _at_anchors(nodes: DataFrame, distance: int) -> DataFrame:
    """A row ``id, print, anchor`` for each anchor, of any part, that a fingerprint is placed at."""
    parts = (f"struct({i} AS part, shiftrightunsigned(print, {at}) & {(1 << n) - 1}L AS value)" for i, (at, n) in enumerate(PARTS))
    checks = []
    for j in range(CODE_BITS.bit_length()):
        mask = sum(1 << b for b in range(CODE_BITS) if (b + 1) >> j & 1)
        checks.append(f"bit_count(value & {mask}L) % 2 * {1 << j}")
    split = nodes.selectExpr("id", "print", f"inline(array({', '.join(parts)}))")
    # A fixed table: at most some 220 changes for each part at the usual distance.
    flips = nodes.sparkSession.createDataFrame(_flips(distance), "part int, syndrome int, own long, flip long")
    return (
        split.withColumn("syndrome", F.expr(" + ".join(checks)).cast("int"))
        .join(F.broadcast(flips), ["part", "syndrome"])
        .where("(value ^ flip) <= (value ^ own)")
        .selectExpr("id", "print", "(value ^ flip) + shiftleft(cast(part AS BIGINT), 32) AS anchor")
    )


def _links(prints: np.ndarray, starts: np.ndarray, distance: int) -> list[np.ndarray]:
    """Pairs of row numbers that connect all near fingerprints of each group; groups begin at ``starts``."""
    sizes = np.diff(np.append(starts, len(prints)))
    group = np.repeat(np.arange(len(starts)), sizes)
    found = []
    rows = np.flatnonzero(np.repeat(sizes <= SMALL_GROUP, sizes))
    for lag in range(1, SMALL_GROUP):
        a, b = rows[:-lag], rows[lag:]
        same = group[a] == group[b]
        if not same.any():
            break
        a, b = a[same], b[same]
        near = np.bitwise_count(prints[a] ^ prints[b]) <= distance
        found.append(np.stack([a[near], b[near]]))
    for g in np.flatnonzero(sizes > SMALL_GROUP):
        left = np.arange(starts[g], starts[g] + sizes[g])
        reached: list[int] = []
        while len(left):
            if not reached:
                reached, left = [left[0]], left[1:]
            at = reached.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= distance
            if near.any():
                found.append(np.stack([np.full(near.sum(), at), left[near]]))
                reached.extend(left[near])
                left = left[~near]
    return found


def near_fingerprints(nodes: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``u, v`` that connect fingerprints with at most ``distance`` different bits.

    ``nodes`` has one row ``id, print`` for each fingerprint; links join such
    structs. An anchor with many fingerprints is cut into cells that each hold
    two blocks of them, so that every pair still meets in some cell and no task
    has to hold them all.
    """
    if distance > MOST_DISTANCE:
        raise ValueError(f"three parts serve distances up to {MOST_DISTANCE} bits")
    placed = _at_anchors(nodes, distance)
    # At most one row for each anchor of the code, 3 * 2**18 of them.
    crowded = placed.groupBy("anchor").count().filter(F.col("count") > CELL_ROWS)
    blocks = crowded.select("anchor", F.ceil(F.col("count") / (CELL_ROWS // 2)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    cells = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(
        F.transform(
            F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.least(x, own) * F.col("blocks") + F.greatest(x, own)
        )
    )
    dealt = placed.join(F.broadcast(blocks), "anchor", "left").select("anchor", F.explode(cells).alias("cell"), "id", "print")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((4, 0), np.int64)
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
                if not held.shape[1]:
                    continue
            changes = np.flatnonzero((held[:2, 1:] != held[:2, :-1]).any(axis=0)) + 1
            whole = held.shape[1] if batch is None else changes[-1] if len(changes) else 0
            if whole:
                ids, prints = held[2, :whole], held[3, :whole].view(np.uint64)
                starts = np.append(0, changes[changes < whole])
                if found := _links(prints, starts, distance):
                    a, b = np.concatenate(found, axis=1)
                    columns = [ids[a], held[3][a], ids[b], held[3][b]]
                    yield pa.record_batch([pa.array(c) for c in columns], ["a", "b", "c", "d"])
                held = held[:, whole:]

    pairs = (
        dealt.select("anchor", F.col("cell").cast("long").alias("cell"), "id", "print")
        .repartition("anchor", "cell")
        .sortWithinPartitions("anchor", "cell")
        .mapInArrow(compare, "a long, b long, c long, d long")
    )
    return pairs.selectExpr("struct(a AS id, b AS print) u", "struct(c AS id, d AS print) v")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """The group of near-duplicates that every row of ``docs`` belongs to.

    Returns ``doc_id, fingerprint, component_id, text_key``: the fingerprint as
    16 hex digits and the smallest ``doc_id`` that can be reached over links of
    at most ``distance`` bits. Null and blank texts have fingerprint 0 and are
    linked like any other; a null ``doc_id`` comes after all others.
    """
    prints = stored(document_fingerprints(docs, shingle), "fingerprints")
    nodes = stored(prints.groupBy("print").agg(F.min("id").alias("id")).select("id", "print"), "distinct-fingerprints")
    reached = connected_components(near_fingerprints(nodes, distance))
    groups = (
        nodes.withColumn("node", F.struct("id", "print"))
        .join(reached, "node", "left")
        .select("print", F.coalesce("root.id", "id").alias("component"))
    )
    return prints.join(stored(groups, "fingerprint-groups"), "print").select(
        id_or_null(F.col("id")).alias("doc_id"),
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        id_or_null(F.col("component")).alias("component_id"),
        "text_key",
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, that of the smallest ``doc_id``."""
    first = (
        near_duplicates(docs, shingle, distance)
        .groupBy("component_id")
        .agg(F.min(F.struct(id_or_last(F.col("doc_id")).alias("id"), "text_key")).alias("first"))
    )
    keys = [id_or_last(F.col("doc_id")), text_key(F.col("text"))]
    return rows_with_keys(docs, keys, first.select("first.id", "first.text_key").distinct())


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicates among the documents below ``root``."""
    return near_duplicates(read_table(spark, root, "documents"))
