"""The trie of all openings that conversations share, to see what caching them would save.

Conversations are sorted by their turns, so those with a common opening stand
together, and cut into shards of bounded size. A shard's trie is one sequence
of parentheses: "(" for every node in the order of a walk through the trie,
and ")" where its subtree ends. Least depths over blocks of the sequence lead
from a "(" to its ")". All figures of a subtree are then differences in
running totals.

Only the openings of a shard's first and last conversation can go on in other
shards. These spines are left open, with the figures of all complete subtrees
that hang from them, and merged into one trie of their own by the same steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rasflow.llm.mixing import word_count
from rasflow.llm.tables import stored

#: Bytes of a turn's digest, and of such digests that a shard holds.
TURN = 16
SHARD = 1 << 24
NOBODY = (1 << 63) - 1
NODE = "sequence binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
SPINE = "path binary, words array<long>, figures array<array<long>>"


def gather_messages(turns: DataFrame) -> DataFrame:
    """``conv_id, messages`` from one row for each turn: ``conv_id, turn, role, text``.

    Turns are in the order of ``turn``, null first; turns that share a number by
    role and text. A null role or text becomes empty.
    """
    message = F.struct(
        F.col("turn").cast("long").alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    )
    gathered = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(message)).alias("all"))
    return gathered.select("conv_id", F.transform("all", lambda m: F.struct(m.role.alias("role"), m.text.alias("text"))).alias("messages"))


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """``conv_id, path, words``: every conversation as the joined digests of its turns, with the words of each.

    ``conversations`` has ``conv_id`` and ``messages``, an array of ``role, text``.
    """
    role, text = (lambda m, c=c: F.coalesce(m[c], F.lit("")) for c in ("role", "text"))
    digest = lambda m: F.md5(F.concat(F.length(role(m)).cast("string"), F.lit(":"), role(m), text(m)).cast("binary"))
    messages = F.coalesce("messages", F.array().cast("array<struct<role: string, text: string>>"))
    return stored(
        conversations.select(
            F.col("conv_id").cast("long"),
            F.unhex(F.array_join(F.transform(messages, digest), "")).alias("path"),
            F.transform(messages, lambda m: word_count(text(m))).alias("words"),
        ),
        "conversation-paths",
    )


def common_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths share from the start."""
    low, high = 0, min(len(a), len(b)) // TURN
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * TURN : middle * TURN] == b[low * TURN : middle * TURN]:
            low = middle
        else:
            high = middle - 1
    return low


def closing_places(depth: np.ndarray, opened: np.ndarray) -> np.ndarray:
    """For each "(" at ``opened`` the place of its ")": the first later one where ``depth`` is lower.

    ``depth`` counts the open parentheses after every place. Blocks of 2, 4, 8,
    ... places hold their least depth. The search climbs to larger blocks until
    one goes low enough, and from there down to the place.
    """
    levels = [depth]
    while len(levels[-1]) > 1:
        last = levels[-1]
        last = np.append(last, last[-1]) if len(last) % 2 else last
        levels.append(np.minimum(last[::2], last[1::2]))
    own, at = depth[opened], opened + 1
    height, open_ends = np.zeros(len(opened), np.int64), np.arange(len(opened))
    for level, least in enumerate(levels):
        low = least[at[open_ends]] < own[open_ends]
        height[open_ends[low]] = level
        open_ends = open_ends[~low]
        at[open_ends] = (at[open_ends] + 1) >> 1
    for level in range(len(levels) - 1, 0, -1):
        down = np.flatnonzero(height == level)
        child = at[down] * 2
        at[down] = child + (levels[level - 1][child] >= own[down])
        height[down] = level - 1
    return at


class Trie:
    """The trie of sorted paths, nodes in the order of a walk from the root."""

    def __init__(self, paths: list[bytes], words: list[np.ndarray]):
        lengths = np.array([len(p) // TURN for p in paths])
        shared = np.array([0, *map(common_turns, paths, paths[1:])])
        opens, closes = lengths - shared, np.append(lengths[:-1] - shared[1:], lengths[-1] + 1)
        opens[0] += 1
        signs = np.repeat(np.tile([1, -1], len(paths)), np.stack([opens, closes], 1).ravel())
        depth, opened = np.cumsum(signs), np.flatnonzero(signs > 0)
        self.depth = depth[opened] - 1
        self.end = np.arange(len(opened)) + (closing_places(depth, opened) - opened + 1) // 2
        self.last = np.cumsum(opens) - 1
        self.words = np.concatenate([[0], *(w[s:] for w, s in zip(words, shared))]).astype(np.int64)
        self.parent, self.sequence = [], []
        line: list[int] = []
        hashes: list = []
        for path, common in zip(paths, shared.tolist()):
            del line[common + 1 :], hashes[common + 1 :]
            for at in range(len(line), len(path) // TURN + 1):
                seen = hashes[-1].copy() if hashes else hashlib.md5()
                seen.update(path[(at - 1) * TURN : at * TURN] if at else b"")
                self.parent.append(line[-1] if line else -1)
                line.append(len(self.sequence))
                hashes.append(seen)
                self.sequence.append(seen.digest())
        self.parent = np.array(self.parent)

    def line(self, row: int) -> np.ndarray:
        """The nodes from the root to where the path ``row`` ends."""
        found = [int(self.last[row])]
        while self.parent[found[-1]] >= 0:
            found.append(int(self.parent[found[-1]]))
        return np.array(found[::-1])

    def sums(self, values: np.ndarray) -> np.ndarray:
        """For every node the sum of ``values`` over its subtree."""
        total = np.concatenate([[0], np.cumsum(values)])
        return total[self.end] - total[:-1]

    def least(self, values: np.ndarray) -> np.ndarray:
        """For every node the least of ``values`` in its subtree."""
        start, found = np.arange(len(values)), values.copy()
        width = 1
        while width <= len(start):
            # ``values`` holds the least of every ``width`` neighbours.
            fits = np.flatnonzero((self.end - start >= width) & (self.end - start < 2 * width))
            found[fits] = np.minimum(values[fits], values[self.end[fits] - width])
            values = np.minimum(values[:-width], values[width:]) if len(values) > width else values
            width *= 2
        return found


class Figures:
    """What is known of every node without its subtree: members that end there, and complete subtrees below."""

    def __init__(self, nodes: int):
        self.members, self.leaves, self.saved, self.children = np.zeros((4, nodes), np.int64)
        self.least = np.full(nodes, NOBODY)

    def add(self, at: np.ndarray, members, least, leaves, saved, children) -> None:
        for mine, more in ((self.members, members), (self.leaves, leaves), (self.saved, saved), (self.children, children)):
            np.add.at(mine, at, more)
        np.minimum.at(self.least, at, least)

    def rows(self, at: np.ndarray) -> list[list[int]]:
        return np.stack([self.members, self.least, self.leaves, self.saved, self.children], 1)[at].tolist()

    def totals(self, trie: Trie) -> Figures:
        """The same with everything below each node; ``children`` counts its own."""
        all_of = Figures(len(trie.parent))
        all_of.members = trie.sums(self.members)
        all_of.least = trie.least(self.least)
        all_of.children = self.children + np.bincount(trie.parent[1:], minlength=len(trie.parent))
        all_of.leaves = trie.sums(self.leaves + (all_of.children == 0))
        all_of.saved = trie.sums(self.saved + (all_of.members - 1) * trie.words)
        return all_of


def node_rows(trie: Trie, totals: Figures, chosen: np.ndarray, known_parent: np.ndarray) -> dict[str, pa.Array]:
    """Columns of ``NODE`` for the ``chosen`` nodes."""
    parent = trie.parent[chosen]
    return {
        "sequence": pa.array([trie.sequence[i] for i in chosen], pa.binary()),
        "parent": pa.array([trie.sequence[i] if i >= 0 else None for i in parent], pa.binary()),
        "conv_id": pa.array(totals.least[chosen]),
        "depth": pa.array(trie.depth[chosen].astype(np.int64)),
        "parent_conv_id": pa.array(totals.least[parent], mask=~known_parent[parent] | (parent < 0)),
        "n_convs": pa.array(totals.members[chosen]),
        "n_children": pa.array(totals.children[chosen]),
        "n_leaves": pa.array(totals.leaves[chosen]),
        "saved_tokens": pa.array(totals.saved[chosen]),
    }


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list, list]]:
    """The columns of sorted rows, cut where some ``SHARD`` bytes of paths are reached."""
    rows: tuple[list, list, list] = ([], [], [])
    size = 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            for column, value in zip(rows, row):
                column.append(value)
            size += len(row[1]) + TURN
            if size >= SHARD:
                yield rows
                rows, size = ([], [], []), 0
    if rows[0]:
        yield rows


def shard_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every shard its complete nodes and its one or two spines."""
    spine_type = pa.struct([("path", pa.binary()), ("words", pa.list_(pa.int64())), ("figures", pa.list_(pa.list_(pa.int64())))])
    for ids, paths, words in shards(batches):
        trie = Trie(paths, words)
        own = Figures(len(trie.parent))
        own.add(trie.last, 1, np.array(ids), 0, 0, 0)
        totals = own.totals(trie)
        first, last = trie.line(0), trie.line(-1)
        complete = np.ones(len(trie.parent), bool)
        complete[first] = complete[last] = False
        inner = np.flatnonzero(complete)
        hanging = inner[~complete[trie.parent[inner]]]
        parts = (totals.members, totals.least, totals.leaves, totals.saved)
        own.add(trie.parent[hanging], *(x[hanging] for x in parts), 1)
        nodes = node_rows(trie, totals, inner, complete)
        yield pa.record_batch([*nodes.values(), pa.nulls(len(inner), spine_type)], [*nodes, "spine"])
        spines = [{"path": paths[0], "words": words[0], "figures": own.rows(first)}]
        if first[-1] != last[-1]:
            # What both spines share is told by the first alone.
            new = ~np.isin(last, first)
            rest = Figures(len(last))
            rest.add(np.flatnonzero(new), *np.array(own.rows(last[new])).reshape(-1, 5).T)
            spines.append({"path": paths[-1], "words": words[-1], "figures": rest.rows(np.arange(len(last)))})
        empty = [pa.nulls(len(spines), c.type) for c in nodes.values()]
        yield pa.record_batch([*empty, pa.array(spines, spine_type)], [*nodes, "spine"])


def merged_spines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of all spines, given in the order of their paths."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    if rows:
        trie = Trie([r["path"] for r in rows], [r["words"] for r in rows])
        own = Figures(len(trie.parent))
        for i, row in enumerate(rows):
            own.add(trie.line(i), *np.array(row["figures"]).T)
        nodes = node_rows(trie, own.totals(trie), np.arange(len(trie.parent)), np.ones(len(trie.parent), bool))
        yield pa.record_batch([*nodes.values()], [*nodes])


def prefix_trie(paths: DataFrame) -> DataFrame:
    """One row for every opening that conversations of :func:`conversation_paths` have, from the empty one on.

    ``sequence`` is a digest of the opening's turns and ``parent`` that of the
    opening one turn shorter. ``conv_id`` is the smallest conversation that
    starts with the opening, ``n_convs`` their number, ``depth`` its turns,
    ``n_children`` the openings one turn longer, ``n_leaves`` those below that
    nothing continues. ``saved_tokens`` is what computing every opening below
    once would save: its last turn's words for each conversation but one.

    A conversation without turns starts with the empty opening only. Repeated
    rows count as conversations of their own; a null id comes after all others.
    No conversations give no rows.
    """
    ids = F.coalesce("conv_id", F.lit(NOBODY)).alias("conv_id")
    ranged = paths.select(ids, "path", "words").repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    found = stored(ranged.mapInArrow(shard_tries, f"{NODE}, spine struct<{SPINE}>"), "shard-tries")
    # One or two rows for each shard of up to a million turns.
    spines = found.filter("spine IS NOT NULL").select("spine.*").repartition(1).sortWithinPartitions("path")
    top = stored(spines.mapInArrow(merged_spines, NODE), "spines")
    nodes = found.filter("spine IS NULL").drop("spine")
    openings = top.select(F.col("sequence").alias("parent"), F.col("conv_id").alias("top_id"))
    joined = nodes.join(openings, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "top_id"))
    return joined.select(top.columns).union(top)


def ending_digests(paths: DataFrame) -> DataFrame:
    """``sequence, ends_sha256``: SHA-256 of the ids, ascending and comma-joined, of the conversations with just these turns.

    Ids are joined in many tasks, so a conversation with very many copies is no burden to one.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.table(batch.columns, ["sequence", "conv_id"])
            groups = table.group_by("sequence", use_threads=False).aggregate([("conv_id", "list"), ("conv_id", "min")])
            texts = [",".join(map(str, ids)) for ids in groups["conv_id_list"].to_pylist()]
            for part in pa.table([groups["sequence"], groups["conv_id_min"], pa.array(texts)], ["sequence", "first", "ids"]).to_batches():
                yield part

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, digest = None, hashlib.sha256()
        done: list[tuple[bytes, str]] = []
        for batch in batches:
            for sequence, ids in zip(batch["sequence"].to_pylist(), batch["ids"].to_pylist()):
                if sequence != before and before is not None:
                    done.append((before, digest.hexdigest()))
                    digest = hashlib.sha256()
                elif before is not None:
                    digest.update(b",")
                digest.update(ids.encode())
                before = sequence
            yield pa.record_batch([pa.array([d[i] for d in done], k) for i, k in enumerate((pa.binary(), pa.string()))], ["sequence", "ends_sha256"])
            done = []
        if before is not None:
            yield pa.record_batch([pa.array([before]), pa.array([digest.hexdigest()])], ["sequence", "ends_sha256"])

    ends = paths.select(F.unhex(F.md5("path")).alias("sequence"), "conv_id").filter("conv_id IS NOT NULL")
    parts = ends.repartitionByRange("sequence", "conv_id").sortWithinPartitions("sequence", "conv_id")
    texts = parts.mapInArrow(listed, "sequence binary, first long, ids string")
    return texts.repartition("sequence").sortWithinPartitions("sequence", "first").mapInArrow(digested, "sequence binary, ends_sha256 string")


def shared_openings(conversations: DataFrame) -> DataFrame:
    """The trie of ``conversations`` (``conv_id, messages``), with a digest of those that end at each node."""
    paths = conversation_paths(conversations)
    nodes = prefix_trie(paths).join(ending_digests(paths), "sequence", "left")
    return nodes.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
