"""Token ids, periodic runs and shared openings against brute force, on made-up and odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import struct
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from rasflow.llm import byte_pairs, periodic_runs, prefix_trie


def test_tokens_are_those_of_the_library(spark, odd_docs, no_docs):
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), byte_pairs.VOCABULARY)
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR has no vocabulary")
    library, vocabulary = Tokenizer.from_file(path), byte_pairs.read_vocabulary(path)
    rng = random.Random(2)
    parts = ["It's", "don't", " ", "\n\x85", "É", "é", "ΑΣ", "İ", "漢字", "\U0001f600", "<|endoftext|>", "12", "a" * 300, "...", "ing", "X\x1cy", "ß"]
    texts = [None, "", " \t", *("".join(rng.choices(parts, k=rng.randint(1, 20))) for _ in range(200)), "no blank" * 5_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in byte_pairs.decode_ids(byte_pairs.encode_texts(docs, vocabulary), vocabulary).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert bytes(row.ids) == struct.pack(f"<{len(ids)}I", *ids), texts[row.doc_id]
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert byte_pairs.encode_texts(odd_docs, vocabulary).count() == odd_docs.count()
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(no_docs, vocabulary), vocabulary).count() == 0


def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    """All runs of at least six words and four periods, by trying every period."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        x = 0
        while x + q < len(words):
            start = x
            while x + q < len(words) and words[x] == words[x + q]:
                x += 1
            length = x - start + q
            shorter = any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, q))
            if length >= max(6, 4 * q) and not shorter:
                found.append((start, length, q))
            x += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_periodic_runs_are_those_of_brute_force(spark, odd_docs, no_docs):
    rng = random.Random(5)
    texts = []
    for _ in range(250):
        words: list[str] = []
        for _ in range(rng.randint(0, 5)):
            phrase = rng.choices("abcd"[: rng.randint(1, 4)], k=rng.randint(1, 40))
            words += (phrase * 9)[: int(len(phrase) * rng.uniform(1, 8))] if rng.random() < 0.6 else rng.choices("abcdefghij", k=20)
        texts.append(rng.choice((" ", " \n\t")).join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    total = 0
    for row in periodic_runs.find_periodic_runs(docs).collect():
        words = texts[row.doc_id].split()
        runs = runs_of(words)
        repeated = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)
        total += len(runs)
    assert total > 100
    odd = periodic_runs.run_digests(periodic_runs.find_periodic_runs(odd_docs)).collect()
    assert len(odd) == odd_docs.count() and all(r.n_runs == 0 and r.start is None for r in odd)
    assert periodic_runs.find_periodic_runs(no_docs).count() == 0


def openings_of(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every opening with its figures, by plain Python."""
    members, longer, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                longer[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
        ends[tuple(turns)].append(conv_id)
    below: dict = {}
    for opening in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", opening[-1][1])) if opening else 0
        leaves = sum(below[x][0] for x in longer[opening]) or 1
        below[opening] = leaves, (len(members[opening]) - 1) * words + sum(below[x][1] for x in longer[opening])
    return sorted(
        (
            min(members[o]),
            len(o),
            min(members[o[:-1]]) if o else -1,
            len(members[o]),
            len(longer[o]),
            *below[o],
            hashlib.sha256(",".join(map(str, sorted(ends[o]))).encode()).hexdigest(),
        )
        for o in members
    )


@pytest.mark.parametrize("shard", [1, 300, 1 << 24])
def test_shared_openings_are_those_of_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_trie, "SHARD", shard)
    rng = random.Random(7)
    # Turns made up for the test; many conversations are equal or begin alike, and one is long.
    conversations = {i: [(rng.choice(("user", "assistant")), f"word {rng.choice('ab')}")] * (i % 3 > 0) + [("user", rng.choice("xyz "))] * (i % 4) for i in range(0, 240)}
    conversations[999] = [("user", f"turn {i}") for i in range(200)]
    rows = [(c, [{"role": r, "text": t} for r, t in turns]) for c, turns in conversations.items()]
    df = spark.createDataFrame(rows, "conv_id long, messages array<struct<role: string, text: string>>")
    found = [tuple(-1 if v is None else v for v in r) for r in prefix_trie.shared_openings(df).collect()]
    assert sorted(found) == openings_of(conversations)


def test_odd_conversations(spark):
    turns = [(1, 1, "user", "b"), (1, None, None, None), (1, 1, "user", "a"), (1, 1, "user", "a"), (2, 0, "", "")]
    gathered = prefix_trie.gather_messages(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: [tuple(m) for m in r.messages] for r in gathered.collect()} == {
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b")],
        2: [("", "")],
    }
    odd = spark.createDataFrame([(None, None), (3, []), (3, [])], "conv_id long, messages array<struct<role: string, text: string>>")
    assert [(r.conv_id, r.n_convs) for r in prefix_trie.shared_openings(odd).collect()] == [(3, 3)]
    assert prefix_trie.shared_openings(odd.limit(0)).count() == 0
