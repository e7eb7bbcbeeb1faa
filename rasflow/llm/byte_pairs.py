"""Byte-pair encoding of texts and its inverse.

Every word starts as a doubly linked list of single bytes. A priority queue
holds the pairs of neighbours that the vocabulary can merge, by the rank of
their merge. Merging a pair makes entries for its neighbours stale; these are
skipped when their turn comes. A word of n bytes takes O(n log n) steps, so a
text without a blank is no trap. Decoding joins the vocabulary's strings.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rasflow.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
#: Words and pieces of words of late whose ids a task remembers, and the longest of them.
REMEMBERED = 400_000
LONGEST_REMEMBERED = 64
#: Texts that a task encodes or decodes before it hands them on.
TEXTS_AT_ONCE = 500


def read_vocabulary(path: str) -> str:
    """The content of a tokenizer file in the JSON format of the ``tokenizers`` library.

    It must hold a BPE model that marks the ends of words and drops blanks.
    """
    with open(path, encoding="utf-8") as file:
        content = file.read()
    model = json.loads(content)["model"]
    if model.get("type") != "BPE" or not model.get("end_of_word_suffix"):
        raise ValueError(f"{path} holds no byte-pair vocabulary with marked word ends")
    return content


def merge_symbols(symbols: list[int], ranks: dict[tuple[int, int], int], merged: list[int]) -> list[int]:
    """Merge neighbours in ``symbols``, lowest rank first and then from the left, until no merge is left.

    ``ranks`` gives the rank of each pair that can merge, and ``merged`` the new symbol of each rank.
    """
    symbols, end = [*symbols, -1], len(symbols)
    before, after = list(range(-1, end)), list(range(1, end + 2))
    # The rank of each symbol's merge with the next one. A queue entry of another rank is stale.
    current = [ranks.get(pair, -1) for pair in zip(symbols, symbols[1:])]
    queue = [rank * end + at for at, rank in enumerate(current) if rank >= 0]
    heapq.heapify(queue)
    while queue:
        rank, at = divmod(heapq.heappop(queue), end)
        if current[at] != rank:
            continue
        gone = after[at]
        right, left = after[gone], before[at]
        symbols[at], symbols[gone], current[gone] = merged[rank], -1, -1
        after[at], before[right] = right, at
        current[at] = rank = ranks.get((symbols[at], symbols[right]), -1)
        if rank >= 0:
            heapq.heappush(queue, rank * end + at)
        if left >= 0:
            current[left] = rank = ranks.get((symbols[left], symbols[at]), -1)
            if rank >= 0:
                heapq.heappush(queue, rank * end + left)
    return [s for s in symbols if s >= 0]


class WordIds(dict):
    """The ids of every blank-separated word, as little-endian 32-bit numbers; encodes words on first sight."""

    def __init__(self, vocabulary: str):
        super().__init__()
        content = json.loads(vocabulary)
        model = content["model"]
        self.ids = model["vocab"]
        self.suffix = model["end_of_word_suffix"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.ranks = {(self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [self.ids[a + b] for a, b in pairs]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.special_pattern = re.compile("(%s)" % "|".join(map(re.escape, self.special))) if self.special else None
        # Unicode rules for case, composed letters and word limits are the library's own.
        rules = Tokenizer.from_str(vocabulary)
        self.normalize = rules.normalizer.normalize_str
        self.split = rules.pre_tokenizer.pre_tokenize_str
        # Printable ASCII signs stand for themselves as bytes, and no rule looks beyond one of them.
        self.plain = str.maketrans({c: self.normalize(c) for c in map(chr, range(33, 127))})
        self.pieces: dict[str, bytes] = {}
        self.older: tuple[dict[bytes, bytes], dict[str, bytes]] = {}, {}

    def encode_piece(self, piece: str) -> bytes:
        signs = [*piece[:-1], piece[-1] + self.suffix]
        found = merge_symbols([self.ids[s] for s in signs if s in self.ids], self.ranks, self.merged)
        return struct.pack(f"<{len(found)}I", *found)

    def split_word(self, word: str) -> list[str]:
        """The normalised pieces of a word, written as signs for bytes."""
        if word.isascii() and word.isalpha():
            return [word.translate(self.plain)]
        return [piece for piece, _ in self.split(self.normalize(word))]

    def encode(self, word: str) -> bytes:
        found = []
        for part in self.special_pattern.split(word) if self.special_pattern else [word]:
            if part in self.special:
                found.append(struct.pack("<I", self.special[part]))
                continue
            for piece in self.split_word(part) if part else ():
                known = self.pieces.get(piece) or self.older[1].get(piece) or self.encode_piece(piece)
                if len(piece) <= LONGEST_REMEMBERED:
                    self.pieces[piece] = known
                found.append(known)
        return b"".join(found)

    def __missing__(self, word: bytes) -> bytes:
        packed = self.older[0].get(word)
        if packed is None:
            packed = self.encode(word.decode("utf-8", "replace"))
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = packed
        if len(self) + len(self.pieces) > REMEMBERED:
            # Words seen of late are found in the older half, so frequent ones are never encoded again.
            self.older = dict(self), self.pieces
            self.pieces = {}
            self.clear()
        return packed


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs``: the token ids of ``text`` as little-endian 32-bit numbers.

    ``vocabulary`` comes from :func:`read_vocabulary`. Strings of special tokens
    in a text become those tokens. A null text counts as empty and has no ids.
    Repeated rows and null ids are kept as they are.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(vocabulary)
        for batch in slices(batches):
            ids = [b"".join(map(words.__getitem__, text.split())) for text in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return docs.select(F.col("doc_id").cast("long"), text.alias("text")).mapInArrow(encoded, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, ids, decoded`` for every row of :func:`encode_texts`: the tokens' strings, joined by spaces.

    Special tokens are written out. No ids give an empty string.
    """

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content = json.loads(vocabulary)
        strings = {i: s for s, i in content["model"]["vocab"].items()} | {t["id"]: t["content"] for t in content["added_tokens"]}
        table = pa.array([strings.get(i, "") for i in range(max(strings, default=-1) + 1)])
        for batch in slices(batches):
            packed = batch.column(1).to_pylist()
            ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
            tokens = table.take(pa.array(np.frombuffer(b"".join(packed), "<u4")))
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), tokens), " ")
            yield pa.record_batch([batch.column(0), batch.column(1), texts], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids binary, decoded string")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Length and digest of the tokens of every document below ``root``, and of the text they decode to.

    The vocabulary is looked up in the folder that ``TOKENIZER_DIR`` names.
    """
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    coded = decode_ids(encode_texts(read_table(spark, root, "documents"), vocabulary), vocabulary)
    return coded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
