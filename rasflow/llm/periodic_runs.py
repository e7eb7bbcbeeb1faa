"""Periodic runs of words: passages that repeat one phrase again and again.

The words of many texts are put end to end, with a sign between texts that
occurs once. At every scale t = 1, 2, 4, ... a string synchronising set picks
positions by the hashes of the next t words alone, so equal passages have
their positions in equal places. Two neighbouring positions with the same next
2t words propose their distance as a period, and the run is then read off the
words themselves. Stretches that repeat a phrase far shorter than t are known
from earlier scales and left out of the set, which keeps it sparse.

That finds every run of at least four periods. Say q is its period, t <= q < 2t.
Among its first t positions one is in the set, as a stretch of 3t words
cannot have a period of q and one of t/4 or less. The next 2t words recur q later, inside
the run, and no sooner, or the run would have a shorter period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least this many words and this many periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Bytes of text that a task searches at once; a longer text is searched alone.
BYTES_AT_ONCE = 1_000_000
OUTSIDE = np.uint64(0xFFFFFFFFFFFFFFFF)
RUNS = "array<struct<start: long, length: long, period: long>>"


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers; never the greatest number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return np.minimum(x ^ (x >> np.uint64(31)), OUTSIDE - np.uint64(1))


def next_and_later(hashes: np.ndarray, t: int) -> np.ndarray:
    """Hashes of 2t words from hashes of t words."""
    return mixed(hashes[:-t] * np.uint64(3) + (hashes[t:] ^ np.uint64(0x9E3779B97F4A7C15)))


def least_of_next(values: np.ndarray, count: int) -> np.ndarray:
    """The least of every ``count`` neighbouring values."""
    width = 1
    while 2 * width <= count:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (count - width)], values[count - width :]) if count > width else values


def synchronising_set(hashes: np.ndarray, t: int) -> np.ndarray:
    """Positions whose hash, or the hash t later, is the least of the t + 1 hashes from there; ``OUTSIDE`` never counts."""
    if len(hashes) <= t:
        return np.zeros(0, np.int64)
    least = least_of_next(hashes, t + 1)
    return np.flatnonzero((least != OUTSIDE) & ((least == hashes[:-t]) | (least == hashes[t:])))


def matching(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, going by ``step`` (1 or -1), equal those ``period`` later."""
    found, size = 0, 64
    while True:
        if step > 0:
            here, later = words[at + found : at + found + size], words[at + found + period : at + found + size + period]
            here = here[: len(later)]
        else:
            low = max(0, at - found - size + 1)
            here, later = words[low : at - found + 1][::-1], words[low + period : at - found + 1 + period][::-1]
        other = here != later
        if other.any():
            return found + int(other.argmax())
        found += len(here)
        if len(here) < size:
            return found
        size *= 2


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """All runs of ``words`` as start, length and smallest period, for runs of up to ``longest`` words."""
    runs: list[tuple[int, int, int]] = []
    hashes, t = mixed(words.astype(np.uint64)), 1
    while LEAST_PERIODS * t <= longest:
        sparse = hashes.copy()
        for start, length, period in runs:
            if LEAST_PERIODS * period <= t <= length:
                sparse[start : start + length - t + 1] = OUTSIDE
        hashes = next_and_later(hashes, t)
        places = synchronising_set(sparse, t)
        ordered = places[np.argsort(hashes[places], kind="stable")]
        distance = np.diff(ordered)
        near = np.flatnonzero((distance >= t) & (distance < 2 * t) & (hashes[ordered[:-1]] == hashes[ordered[1:]]))
        known: dict[int, int] = {}
        for at, period in sorted(zip(ordered[near].tolist(), distance[near].tolist())):
            if at < known.get(period, 0):
                continue
            ahead = matching(words, at, period, 1)
            start = at - matching(words, at - 1, period, -1) if at else 0
            length = at + ahead + period - start
            known[period] = at + ahead
            if length >= LEAST_PERIODS * period:
                runs.append((start, length, period))
        t *= 2
    return [r for r in runs if r[1] >= LEAST_WORDS]


def words_of(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Where each text's words begin and end, and the words of all texts."""
    lists = pc.ascii_split_whitespace(texts)
    words, parents = lists.flatten(), pc.list_parent_indices(lists)
    real = pc.not_equal(words, "")
    counts = np.bincount(parents.filter(real).to_numpy(), minlength=len(texts))
    return np.concatenate([[0], np.cumsum(counts)]), words.filter(real)


def runs_of_texts(ends: np.ndarray, words: pa.Array) -> list[list[tuple[int, int, int]]]:
    """The runs of every text, by start and then period."""
    counts = np.diff(ends)
    texts = len(counts)
    owner = np.repeat(np.arange(texts), counts)
    numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64) + texts
    line = np.empty(len(numbers) + texts, np.int64)
    line[np.arange(len(numbers)) + owner] = numbers
    borders = ends[1:] + np.arange(texts)
    line[borders] = np.arange(texts)
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(texts)]
    for start, length, period in find_runs(line, int(counts.max(initial=0))):
        text = int(np.searchsorted(borders, start))
        found[text].append((start - int(ends[text]) - text, length, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def without_repeats(ends: np.ndarray, words: pa.Array, runs: list[list[tuple[int, int, int]]]) -> pa.Array:
    """The texts with only the first period of every run, words joined by single spaces."""
    keep = np.ones(len(words), bool)
    for first, found in zip(ends.tolist(), runs):
        for start, length, period in found:
            keep[first + start + period : first + start + length] = False
    left = np.concatenate([[0], np.cumsum(keep)])[ends]
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(keep))), " ")


def portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in portions of some ``BYTES_AT_ONCE`` of text, short texts first.

    Texts of one size need the same scales.
    """
    batch = batch.take(pc.sort_indices(pc.binary_length(batch.column(1))))
    sizes = pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // BYTES_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``docs``.

    A run is a stretch of words in which words one smallest period apart are
    equal, that no neighbouring word extends, and that is at least six words
    and four periods long. ``runs`` lists start, length and period in words,
    by start and then period. ``collapsed`` is the text without the words of
    runs after their first period, joined by single spaces. A null or blank
    text has no runs and collapses to an empty one. Rows that repeat, and null
    ids, are kept as they are.
    """
    kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch):
                ends, words = words_of(part.column(1))
                runs = runs_of_texts(ends, words)
                listed = pa.array([[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs], kind)
                columns = [part.column(0), listed, without_repeats(ends, words, runs)]
                yield pa.record_batch(columns, ["doc_id", "runs", "collapsed"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    return rows.mapInArrow(searched, f"doc_id long, runs {RUNS}, collapsed string")


def run_digests(runs: DataFrame) -> DataFrame:
    """The result of :func:`find_periodic_runs` in one short row for each: the longest run, and digests of the rest."""
    longest = F.expr("array_max(transform(runs, r -> struct(r.length, -r.start AS start, -r.period AS period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return runs.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
