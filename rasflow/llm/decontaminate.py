"""Benchmark decontamination: passages of documents that are within a small edit distance of a test item.

Edit distance is mapped to Hamming distance by the random walk of Chakraborty,
Goldenberg and Koucky (2016): a pointer moves through the text, at every step
by one character or none, as a random bit for that step and character says.
Texts that differ by few edits soon walk in step again and show the same
characters. Sampled steps of the walk are hash keys; several walks and several
samples of each bring recall to the target. Windows of documents are hashed at
regular distances, windows of the items at every character, so that a copy
always holds some window in line with one of the item's. Windows that meet are
checked by exact edit distance of the whole item. Items too short for a window
are searched as they are, as whole words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rasflow.sources.tables import read_table

#: Accepted edit distance, as a share of the item's length.
EDITS = 0.2
WALKS = 2
SAMPLES = 4
#: Sampled steps for each character of a window, and the least number of them.
SAMPLED_SHARE, LEAST_SAMPLED = 0.84, 12
#: Item lengths from which a window length and distance apply. An item has several windows, so that one with few edits is among them.
SIZES = ((80, 24, 10), (20, 12, 4))
#: Items that one pass over the documents looks for.
ITEMS = 2_000
#: Characters of documents that are hashed at a time.
CHUNK = 1 << 21


def plain(text: str | None) -> str:
    """Lower case, one space between words."""
    return " ".join((text or "").lower().split())


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint8)


def window_keys(codes: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Hash keys of the windows of ``codes`` at ``starts``: a row for each walk and sample."""
    steps = window * 3 // 2
    picked = max(LEAST_SAMPLED, int(window * SAMPLED_SHARE))
    codes = np.append(codes, np.zeros(steps, np.uint8))
    keys = np.empty((WALKS * SAMPLES, len(starts)), np.uint64)
    for walk in range(WALKS):
        random = np.random.default_rng([walk, window])
        moves = random.integers(0, 2, (steps, 256), np.uint8)
        sampled = np.stack([np.isin(np.arange(steps), random.choice(steps, picked, False)) for _ in range(SAMPLES)])
        own = keys[walk * SAMPLES : (walk + 1) * SAMPLES]
        own[:] = np.arange(1, SAMPLES + 1, dtype=np.uint64)[:, None] + np.uint64(walk * SAMPLES + (window << 8))
        at = starts.astype(np.int64)
        for step in range(np.flatnonzero(sampled.any(axis=0))[-1] + 1):
            seen = codes[at]
            for sample in np.flatnonzero(sampled[:, step]):
                own[sample] *= np.uint64(0x9E3779B97F4A7C15)
                own[sample] += seen
            at += moves[step][seen]
    keys ^= keys >> np.uint64(29)
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    return keys ^ keys >> np.uint64(32)


def best_match(item: str, text: str, most: int | None = None) -> tuple[int, int]:
    """Least edit distance of ``item`` to any part of ``text``, and where the first such part ends (Myers, 1999).

    With ``most``, it stops once no part can come within so many edits any more.
    """
    places: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        places[c] |= 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = full, 0, len(item)
    best = (score, 0)
    # One more character lowers the distance by at most one.
    beyond = len(text) + (len(item) if most is None else most)
    for i, c in enumerate(text):
        if score + i > beyond and best[0] > (most or 0):
            break
        equal = places.get(c, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        rise, fall = down | (full & ~(diagonal | up)), up & diagonal
        score += 1 if rise & last else -1 if fall & last else 0
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | (full & ~(diagonal | rise)), rise & diagonal
        if score < best[0]:
            best = (score, i + 1)
    return best


@dataclass
class ItemIndex:
    """Hash keys of every window of some benchmark items."""

    items: list[tuple[int, str]]
    sizes: list[tuple[int, int]]
    keys: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    known: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[int, str]]) -> ItemIndex:
        items = [(i, plain(t)) for i, t in items]
        found, sizes = [], []
        for n, (_, text) in enumerate(items):
            if size := next(((w, d) for least, w, d in SIZES if len(text) >= least), None):
                sizes.append(size)
                offsets = np.arange(len(text) - size[0] + 1)
                keys = window_keys(_codes(text), offsets, size[0])
                found.append((keys.ravel(), np.full(keys.size, n), np.tile(offsets, len(keys))))
        keys, item, offset = (np.concatenate([x[i] for x in found]) if found else np.empty(0, np.int64) for i in range(3))
        order = np.argsort(keys, kind="stable")
        known = np.zeros(1 << 22, bool)
        known[(keys & np.uint64(len(known) - 1)).astype(np.int64) if found else []] = True
        return cls(items, sorted(set(sizes)), keys[order], item[order], offset[order], known)

    @cached_property
    def short_items(self) -> ahocorasick.Automaton | None:
        """Items that have no window, to be found all at once."""
        found = ahocorasick.Automaton()
        for n, (_, text) in enumerate(self.items):
            if 0 < len(text) < SIZES[-1][0]:
                found.add_word(text, [*found.get(text, []), n])
        found.make_automaton()
        return found if len(found) else None

    def short_matches(self, text: str) -> Iterator[tuple[int, int, int]]:
        """``item number, begin, end`` of short items that stand in ``text`` as whole words."""
        for last, items in self.short_items.iter(text) if self.short_items and text else ():
            begin, end = last + 1 - len(self.items[items[0]][1]), last + 1
            if not (text[begin - 1 : begin].isalnum() or text[end : end + 1].isalnum()):
                yield from ((n, begin, end) for n in items)

    def candidates(self, texts: list[str]) -> set[tuple[int, int, int]]:
        """``text number, item number, about where the item would begin``, to a quarter of its length."""
        codes = _codes("".join(texts))
        ends = np.cumsum([len(t) for t in texts])
        found = set()
        for window, distance in self.sizes:
            starts = [np.arange(e - len(t), e - window + 1, distance) for t, e in zip(texts, ends)]
            starts = np.concatenate(starts) if starts else np.empty(0, np.int64)
            if not len(starts):
                continue
            for keys in window_keys(codes, starts, window):
                hits = np.flatnonzero(self.known[(keys & np.uint64(len(self.known) - 1)).astype(np.int64)])
                first, last = (np.searchsorted(self.keys, keys[hits], side) for side in ("left", "right"))
                for at, a, b in zip(starts[hits[last > first]], first[last > first], last[last > first]):
                    text = int(np.searchsorted(ends, at, "right"))
                    for n in range(a, b):
                        item = int(self.item[n])
                        begin = int(at - (ends[text - 1] if text else 0) - self.offset[n])
                        quarter = max(1, len(self.items[item][1]) // 4)
                        found.add((text, item, round(begin / quarter) * quarter))
        return found

    def matches(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, int, int]]:
        """``text number, item number, edit distance, begin, end`` of every item found; positions are in :func:`plain` text."""
        chunk: list[str] = []
        first = 0
        for n, text in enumerate([*texts, None]):
            if chunk and (n == len(texts) or sum(map(len, chunk)) > CHUNK):
                yield from ((first + t, *found) for t, *found in self._checked(chunk))
                chunk, first = [], n
            chunk.append(plain(text))

    def _checked(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, int]]:
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text, item, begin in sorted(self.candidates(texts)):
            wanted = self.items[item][1]
            most = int(len(wanted) * EDITS)
            slack = most + len(wanted) // 8 + 1
            low = max(0, begin - slack)
            part = texts[text][low : max(0, begin) + len(wanted) + slack]
            edits, end = best_match(wanted, part, most)
            if edits <= most and (edits,) < best.get((text, item), (most + 1,)):
                back = best_match(wanted[::-1], part[max(0, end - len(wanted) - most) : end][::-1])[1]
                best[text, item] = (edits, low + end - back, low + end)
        for text, whole in enumerate(texts):
            for item, begin, end in self.short_matches(whole):
                best.setdefault((text, item), (0, begin, end))
        yield from ((text, item, *found) for (text, item), found in best.items())


def _indexes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """The benchmark in blocks of about ``ITEMS`` items, each small enough for every task."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).filter("text IS NOT NULL")
    blocks = -(-items.count() // ITEMS)
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        yield ItemIndex.of(sorted((tuple(r) for r in own.distinct().collect()), key=lambda r: (r[0] is None, r)))


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark item that a document holds, whole or with few edits.

    Returns ``doc_id, item_id, edits, item_chars, begin, end``, one row for each
    document and item, for the closest copy. Case and blanks don't count; up to
    a fifth of the item's characters may differ. ``begin`` and ``end`` count
    characters of the text in lower case with single spaces. Null and blank
    texts match nothing. Items of under 20 characters match only as they are, between
    other signs than letters and digits.
    """
    found = None
    for index in _indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(tuple(vars(index).values()))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own = ItemIndex(*shared.value)
            for batch in batches:
                rows = []
                for text, item, *place in own.matches(batch.column(1).to_pylist()):
                    item_id, wanted = own.items[item]
                    rows.append((batch.column(0)[text].as_py(), item_id, place[0], len(wanted), *place[1:]))
                columns = zip(*rows) if rows else [[]] * 6
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names)

        names = ["doc_id", "item_id", "edits", "item_chars", "begin", "end"]
        rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        part = rows.mapInArrow(search, ", ".join(f"{n} long" for n in names))
        found = part if found is None else found.union(part)
    if found is None:
        empty = "doc_id long, item_id long, edits long, item_chars long, begin long, end long"
        return docs.sparkSession.createDataFrame([], empty)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; no shuffle is needed."""
    text = docs.columns.index("text")
    for index in _indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(tuple(vars(index).values()))

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own = ItemIndex(*shared.value)
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[m[0] for m in own.matches(batch.column(text).to_pylist())]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Items of the table ``benchmark`` that the documents below ``root`` hold."""
    return leaked_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
