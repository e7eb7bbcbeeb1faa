"""Corpus operators against brute force, and on odd and empty tables. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from rasflow.llm import (
    decontaminate,
    exact_dedup,
    language,
    licences,
    mixing,
    personal_data,
    quality,
    simhash,
    toxicity,
    url_filter,
)
from rasflow.llm.components import connected_components
from made_up import made_up_text


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_exact_copies(spark, odd_docs, no_docs):
    index = exact_dedup.new_index(spark)
    found = {}
    for doc_id, keep_id, size, kept, digest in rows(exact_dedup.deduplicate(odd_docs, index)):
        found.setdefault(doc_id, []).append((keep_id, size, kept, digest))
    assert [x[:3] for x in found[2]] == [(1, 4, False)] * 2
    assert found[8][0][:3] == (1, 4, False)
    assert found[1][0][3] == hashlib.sha256(made_up_text(2).encode()).hexdigest()
    assert found[4][0][:3] == (3, 3, False)
    assert found[5][0][0] == 5  # one blank is not an empty text
    assert exact_dedup.deduplicate(no_docs, index).count() == 0
    later = spark.createDataFrame([(0, made_up_text(2)), (20, made_up_text(20))], "doc_id long, text string")
    assert {r[0]: r[1] for r in rows(exact_dedup.deduplicate(later, index))} == {0: 1, 20: 20}
    once = exact_dedup.drop_exact_copies(odd_docs, exact_dedup.new_index(spark))
    assert once.columns == odd_docs.columns
    texts = [" ".join(re.split(r"[\x20\x09-\x0D]+", r.text or "")) for r in once.collect()]
    assert len(texts) == len(set(texts)) == 7


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "u long, v long")
    found = dict(rows(connected_components(links)))
    assert found == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_fingerprints_stay_the_same():
    texts = [None, "", " \n", "One", "a b c", "a b c d", "A  b\tc\nd e", "ä \ud800 b c d e\x1cf", "x " * 100 + "y"]
    assert [simhash.fingerprint(x) for x in texts] == [
        0,
        0,
        0,
        4979828377929325953,
        -2167479932694485896,
        -1084981742541653758,
        6976146784380788992,
        2838442344336195226,
        -8805499046555192757,
    ]
    assert simhash.fingerprint("a b c d e", 2) == 6994257424920095052
    assert simhash.fingerprint("a b", 1) == -9205289395534126912


def test_near_fingerprints_lose_no_link(spark, monkeypatch):
    rng = random.Random(4)
    prints = {0, -1}
    for _ in range(60):
        base = rng.getrandbits(64)
        for _ in range(5):
            prints.add(base - (1 << 64) if base >> 63 else base)
            for b in rng.sample(range(64), rng.randint(1, 4)):
                base ^= 1 << b
    prints = sorted(prints)
    values = np.array(prints, np.int64).view(np.uint64)
    near = {(a, b) for i, a in enumerate(prints) for b, d in zip(prints, np.bitwise_count(values ^ values[i])) if a < b and d <= 4}
    nodes = spark.createDataFrame([(p, p) for p in prints], "id long, print long")
    found = simhash.near_fingerprints(nodes).select("u.print", "v.print").collect()
    assert {tuple(sorted(r)) for r in found} == near
    # The same in cells, as for crowded anchors.
    monkeypatch.setattr(simhash, "CELL_ROWS", 4)
    found = simhash.near_fingerprints(nodes).select("u.print", "v.print").collect()
    assert {tuple(sorted(r)) for r in found} == near


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4, 8])
def test_near_fingerprints_meet_with_few_copies(spark, distance):
    rng = random.Random(distance)
    pairs = set()
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a ^ sum(1 << x for x in rng.sample(range(64), distance))
        pairs.add(tuple(sorted(x - (1 << 64) if x >> 63 else x for x in (a, b))))
    prints = sorted({x for pair in pairs for x in pair})
    nodes = spark.createDataFrame([(p, p) for p in prints], "id long, print long")
    found = simhash.near_fingerprints(nodes, distance).select("u.print", "v.print").collect()
    assert {tuple(sorted(r)) for r in found} == {(a, b) for a, b in pairs if a != b}
    if distance <= simhash.DISTANCE:
        assert simhash._at_anchors(nodes, distance).count() < 20 * len(prints)


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    found = {r.doc_id: r for r in simhash.near_duplicates(odd_docs).collect()}
    assert found[3].fingerprint == found[5].fingerprint == "0" * 16
    assert {found[i].component_id for i in (3, 4, 5)} == {3}
    assert {found[i].component_id for i in (1, 2, 8)} == {1}
    assert found[7].component_id == 6
    assert simhash.near_duplicates(no_docs).count() == 0
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 6, 9]


def test_mix_comes_near_its_targets(spark, odd_docs, no_docs):
    docs = [(i, made_up_text(i, 5 + i % 40), ("a", "b", "c", None)[min(3, i % 10)]) for i in range(800)]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string")
    found = mixing.copies_taken(df).collect()
    total = sum(r["size"] for r in found)
    assert abs(sum({r.source_size: r.target for r in found}.values()) - total) < 1
    for size, target in {(r.source_size, r.target) for r in found}:
        assert target <= 3 * size
        assert abs(sum(r.taken for r in found if r.source_size == size) - target) <= 45
    assert all(r.taken <= 3 * r["size"] for r in found)
    assert sorted(rows(mixing.copies_taken(df))) == sorted(map(tuple, found))
    mixed = mixing.mix(df)
    assert mixed.count() == sum(r.copies for r in found)
    assert mixing.copies_taken(odd_docs).count() == odd_docs.count()
    assert mixing.mix(odd_docs).columns == [*odd_docs.columns, "copy"]
    assert mixing.copies_taken(no_docs).count() == mixing.mix(no_docs).count() == 0


def test_best_match_is_edit_distance():
    rng = random.Random(3)
    for _ in range(200):
        item, text = ("".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(2))
        before = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            now = [i]
            for j, b in enumerate(text, 1):
                now.append(min(before[j] + 1, now[-1] + 1, before[j - 1] + (a != b)))
            before = now
        assert decontaminate.best_match(item, text) == (min(before), before.index(min(before)))


def test_benchmark_leaks(spark, odd_docs, no_docs):
    items = [(i, made_up_text(500 + i, 35)) for i in range(30)] + [(99, None), (98, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = []
    for i, text in items[:30]:
        words = text.upper().split()
        words[7] = "changed"
        docs += [(i, f"{made_up_text(i)} {' '.join(words)} {made_up_text(i + 50)}"), (100 + i, made_up_text(900 + i))]
    found = {(r.doc_id, r.item_id) for r in decontaminate.leaked_items(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()}
    assert found == {(i, i) for i in range(30)}
    assert decontaminate.drop_leaks(odd_docs, benchmark).count() == odd_docs.count()
    assert decontaminate.leaked_items(no_docs, benchmark).count() == 0
    assert decontaminate.leaked_items(odd_docs, benchmark.limit(0)).count() == 0


def test_edited_items_of_every_length_are_found():
    rng = random.Random(7)
    for length in (25, 30, 60, 79, 80, 90, 110, 200, 500):
        items = [(i, made_up_text(1000 * length + i, length)[:length].strip()) for i in range(60)]
        for share in (0.05, 0.1):
            texts = []
            for _, item in items:
                changed = list(item)
                for place in rng.sample(range(len(item)), int(len(item) * share)):
                    changed[place] = rng.choice(("", "q", changed[place] + "q"))
                texts.append(made_up_text(rng.randrange(99), 20) + " " + "".join(changed) + " " + made_up_text(5, 20))
            found = {match[:2] for match in decontaminate.ItemIndex.of(items).matches(texts)}
            assert sum((i, i) in found for i, _ in items) >= 54, (length, share)


def test_short_items_are_found_as_whole_words(spark):
    benchmark = spark.createDataFrame([(1, "What is 2+2?"), (2, "is 2"), (3, "is 2"), (4, "漢字")], "item_id long, text string")
    texts = ["So: what  IS 2+2? Four.", "this 2 and is 22", "漢字", "漢字漢", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits, r.begin, r.end) for r in decontaminate.leaked_items(docs, benchmark).collect()}
    assert found == {(0, 1, 0, 4, 16), (0, 2, 0, 9, 13), (0, 3, 0, 9, 13), (2, 4, 0, 0, 2)}


def test_letters_of_all_scripts_are_letters():
    for text in ("漢字仮名交じり文", "привет", "letters", "שלום"):
        assert quality.passages(text)[0, 0] == 1
    assert quality.passages("ПРИВЕТ")[0, 1] == 1
    assert quality.passages("\U0001f600—\ud800")[0, :2].sum() == 0
    assert len(quality.passages("word " * 30_000)) == 250


@pytest.fixture(scope="session")
def labelled(spark):
    rng = random.Random(9)
    docs, labels = [], []
    for i in range(400):
        bad, toxic = i % 4 == 0, i % 5 == 0
        words = made_up_text(i, 80).split()
        if toxic:
            words[rng.randrange(80)] = words[rng.randrange(80)] = rng.choice(("zzkwy", "zzkwig"))
        docs.append((i, " ".join(w + "###" if bad else w for w in words), "xx" if i % 2 else "yy"))
        labels.append((i, int(not bad), int(toxic)))
    return (
        spark.createDataFrame(docs, "doc_id long, text string, lang string"),
        spark.createDataFrame([*labels, (1, 0, 1), (None, 1, 1), (2, None, None)], "doc_id long, quality int, toxic int"),
    )


def test_quality_and_toxicity_on_held_out_documents(labelled, odd_docs, no_docs):
    docs, labels = labelled
    model = quality.quality_model(docs, labels)
    found = [r for r in quality.score_quality(docs, model).collect() if r.held_out]
    assert sum(r.predicted == (r.doc_id % 4 != 0) for r in found) >= 0.95 * len(found)
    assert quality.score_quality(odd_docs, model).filter("score BETWEEN 0 AND 1").count() == odd_docs.count()
    assert quality.keep_quality(no_docs, model).count() == 0
    model = toxicity.toxicity_model(docs, labels)
    found = [r for r in toxicity.score_toxicity(docs, model).collect() if r.held_out]
    assert sum(r.predicted == (r.doc_id % 5 == 0) for r in found) >= 0.9 * len(found)
    assert toxicity.score_toxicity(odd_docs, model).filter("score BETWEEN 0 AND 1").count() == odd_docs.count()


def test_toxic_words_seen_once_count_in_a_large_vocabulary(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghilmnoprstu", k=10)) for _ in range(100_000)]
    docs = [(i, " ".join(words[i::600])) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int")
    model = toxicity.toxicity_model(spark.createDataFrame(docs, "doc_id long, text string"), labels)
    model.weights = np.array(toxicity.USUAL)  # no word repeats, so there is nothing to calibrate on
    ids = {r.doc_id for r in labels.filter(~toxicity.held_out(labels.doc_id) & ~toxicity.calibrated(labels.doc_id)).collect()}
    again = spark.createDataFrame([(i, t) for i, t in docs if i in ids], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(again, model).collect()}
    assert min(x for i, x in scores.items() if i % 5 == 0) > max(x for i, x in scores.items() if i % 5)


def test_word_scores_are_those_of_both_models(spark, monkeypatch):
    words = {"abab": (3, 1), "abc": (0, 2), "abcdefghijklmnop": (1, 0), "abcdefgxy": (1, 2), "ab": (5, 0), "zzz": (2, 2)}
    counts, kinds = {}, {}
    for word, both in words.items():
        path = (word[:3], *word[3:], "$")
        for end in range(1, len(path) + 1):
            counts[path[:end]] = [a + b for a, b in zip(counts.get(path[:end], (0, 0)), both)]
            kinds[path[:end]] = kinds.get(path[:end], 0) + 1

    def likelihood(path, c):
        after = [n[c] for p, n in counts.items() if p[:-1] == path[:-1]]
        left = 0.75 * sum(n > 0 for n in after) / sum(after) if sum(after) else 1.0
        shared = kinds.get(path, 0) / sum(n for p, n in kinds.items() if p[:-1] == path[:-1])
        return max(counts[path][c] - 0.75, 0) / max(1, sum(after)) + left * shared if path in counts else left

    def score(word):
        path, total = (word[:3], *word[3:], "$"), 0.0
        for end in range(1, len(path) + 1):
            total += np.log(likelihood(path[:end], 1) / likelihood(path[:end], 0))
            if path[:end] not in counts:
                break
        return total

    model = toxicity.counted_model(spark.createDataFrame([(w, *n) for w, n in words.items()], "word string, ordinary long, toxic long"))
    asked = [*words, "abd", "zz", "a", "abce", "abcdefghijk", "abcdefgxyz"]
    found = {r.word: r.score for r in toxicity.word_scores(spark.createDataFrame([(w, 1) for w in asked], "word string, texts long"), model).collect()}
    assert found.keys() == set(asked)
    for word in asked:
        assert abs(found[word] - score(word)) < 1e-6, word
    # Words that are joined give a text the same features as words that every task has.
    texts = spark.createDataFrame([(1, "abab abc zz zz abc"), (2, None), (3, "abd")], "doc_id long, text string")
    every = sorted(rows(toxicity.with_features(texts, model)))
    monkeypatch.setattr(toxicity, "COMMON", 0)
    assert sorted(rows(toxicity.with_features(texts, model))) == every


def test_frequent_sequences_stay_within_the_limit(spark):
    counts = spark.createDataFrame([("a", 3, 2), ("b", 0, 2), ("c", 1, 1), ("d", 1, 0)], "gram string, ordinary long, toxic long")
    for most, kept in ((0, ""), (1, "a"), (2, "a"), (3, "abc"), (4, "abcd"), (9, "abcd")):
        assert sorted(r.gram for r in toxicity.most_frequent(counts, most).collect()) == list(kept)
    assert toxicity.most_frequent(counts.limit(0), 5).count() == 0


def test_languages(spark, odd_docs, no_docs):
    rng = random.Random(1)
    kinds = {"xx": "the of and with that from this have".split(), "yy": "der die und nicht eine ist auch sich".split()}
    docs = [(i, " ".join(rng.choices(kinds[k], k=30)), k) for i in range(200) for k in ("xx" if i % 2 else "yy",)]
    df = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    samples = language.language_samples(df)
    assert all(r.lang_pred == ("xx" if r.doc_id % 2 else "yy") for r in language.identify_languages(df, samples).collect())
    odd = {r.doc_id: r.lang_pred for r in language.identify_languages(odd_docs, samples).collect()}
    assert odd[3] == odd[4] == odd[5] == "und"
    assert language.identify_languages(no_docs, language.language_samples(no_docs)).count() == 0


def test_personal_data(spark, odd_docs, no_docs):
    # Invented identifiers.
    text = "mail é a.b@x.example.org or +1 (555) 010-9999, host 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111."
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = personal_data.find_personal_data(df).first()
    assert (found.n_email, found.n_ip, found.n_card, found.n_phone) == (1, 1, 1, 1)
    parts = {k: text[int(a) : int(b)] for k, a, b in (s.split(":") for s in found.spans.split(","))}
    assert parts == {"email": "a.b@x.example.org", "phone": "+1 (555) 010-9999", "ip": "10.0.0.255", "card": "4111 1111 1111 1111"}
    near = [(i, f"employee number {'k' if i > 20 else ''}{10_000 + i}{'' if i > 20 else '@x.example.org'} {i}") for i in range(1, 23)]
    spans = {r.doc_id: r.spans for r in personal_data.find_personal_data(spark.createDataFrame(near, "doc_id long, text string")).collect()}
    assert spans[21] == "id:16:22"
    assert personal_data.find_personal_data(odd_docs).count() == odd_docs.count()
    assert personal_data.find_personal_data(no_docs).count() == 0


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """The spans of the four formats by plain Python."""
    formats = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def fits(kind: str, value: str) -> bool:
        digits = [int(c) for c in re.sub("[^0-9]", "", value)]
        if kind == "ip":
            return all(int(part) <= 255 for part in value.split("."))
        if kind == "card":
            doubled = [d * 2 - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))]
            return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    found = []
    for place, (kind, pattern) in enumerate(formats.items()):
        found += [(m.start(), place, kind, m.end()) for m in re.finditer(pattern, text) if fits(kind, m[0])]
    return [(start, end, kind) for start, _, kind, end in sorted(found)]


def test_personal_data_is_that_of_plain_python(spark):
    # Invented identifiers, cut and joined at random.
    rng = random.Random(8)
    parts = ["a.b@x.example.org", "@", "10.0.0.255", "999.1", "4111 1111 1111 1111", "+1 (555) 010-9999", "é漢 ", ". ", "7", "-", "word\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data.find_personal_data(docs).collect():
        listed = ",".join(f"{kind}:{start}:{end}" for start, end, kind in base_spans(texts[row.doc_id]))
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), texts[row.doc_id]


def test_texts_full_of_parts_and_numbers(spark):
    texts = ["a@" + "b." * 100_000 + "c", "1.2.3.4 " * 500 + "12345 " * 20_000, "released under the license " + "x-" * 100_000 + "y"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert (found[0].n_email, found[1].n_ip) == (1, 500)
    assert found[1].spans.split(",")[499] == "ip:3992:3999"
    assert licences.find_licences(docs, licences.licence_classifier(docs)).count() == 3


def test_contexts_are_learnt_from_every_format(spark):
    # Invented identifiers.
    letters = "abcdefghijklmnopqrstu"
    texts = [f"please write to ({c}@x.example.org) now" for c in letters] + [f"he can ring +1 (017) 555-01{i} now" for i in range(10, 31)]
    texts += ["please write to k12345 now", "he can ring 5550-1999 now", "it has number 12345 now"]
    # Mostly followed by other numbers, so what stands after it is not personal.
    texts += [f"the code {c}@x.example.org" for c in letters[:8]] + [f"the code {i}" for i in range(70_000, 70_030)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}
    assert [spans[i] for i in (42, 43, 44)] == ["id:16:22", "id:12:21", ""]
    assert {spans[i] for i in range(53, 83)} == {""}


def test_licences(spark, odd_docs, no_docs):
    texts = ["Some text.\nReleased under the MIT License.", "Licensed under CC BY-NC 4.0.\nmore", "He lost his fishing licence again.", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = licences.licence_classifier(odd_docs)
    found = {r.doc_id: r.licences for r in licences.find_licences(docs, model).collect()}
    assert found == {0: "MIT", 1: "CC-BY-NC", 2: None, 3: None}
    assert licences.find_licences(odd_docs, model).count() == odd_docs.count()
    assert licences.find_licences(no_docs, model).count() == 0


def test_urls(spark):
    urls = ["http://A.example.ORG/en/12?x", "https://b.com/de/1#a", "http://listed.net/p/?utm_source=z", "http://free.net/", None, "nothing"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("https://www.listed.net/p",), (None,)], "url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, listed).collect()}
    assert found == {
        0: ("a.example.org", "/en/12", "example.org/en/1", "block"),
        1: ("b.com", "/de/1", "com/de/", "block"),
        2: ("listed.net", "/p/", None, "block"),
        3: ("free.net", "/", None, "allow"),
        4: ("", "", None, "allow"),
        5: ("", "", None, "allow"),
    }
    assert url_filter.judge_urls(pages.limit(0), listed.limit(0)).count() == 0
