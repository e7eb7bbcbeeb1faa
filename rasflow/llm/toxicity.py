"""Toxicity by class-conditional Kneser-Ney models.

Two models tell how likely a word is in toxic and in ordinary documents, letter
by letter after all that the word began with. Each discounts its own counts and
backs off to one lower order that both share: in how many different words a
letter follows that beginning. An expression too rare to tell the classes apart
so gets about the same likelihood from both, and forms of a word that were
never seen are judged by their stem. A document is judged by its most telling
words and by the difference of its two log-likelihoods per word.

The models are counts of words. Words are scored where the counts of those that
begin alike are, each different word once, so neither texts nor parts of words
are moved.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rasflow.llm.bloom import with_possible
from rasflow.llm.tables import held_out, labelled_sample, one_label, stored
from rasflow.sources.tables import read_table

#: First letters of a word that are told at once, so that words can be dealt to tasks by them.
HEAD = 3
CLASSES = ("ordinary", "toxic")
DISCOUNT = 0.75
#: Labelled documents of either class on which scores are calibrated.
SAMPLE = 3_000
THRESHOLD = 0.3
#: Words whose scores are sent to all tasks, the most frequent ones; all others get theirs by a join.
COMMON = 200_000
#: Scores are multiples of one part in this many, so their sums don't depend on the order.
PARTS = float(1 << 30)
END = ""
WORDS = re.compile(r"[^\W\d_]+")
TOP = 3
#: Weights of the three most telling words, the mean and the constant that suit most corpora.
USUAL = (0.7, 0.7, 0.35, 0.0, -8.0)


def calibrated(doc_id: Column) -> Column:
    """Whether a document serves to calibrate scores; it is then left out of the counts."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 8 == 3


def word_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``word, ordinary, toxic``: occurrences in all labelled documents of either class.

    Texts without a label are mostly left where they are, by a Bloom filter of
    the labelled ids. Common words move as one row for each task.
    """
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}]+"), F.lit(0)))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    labelled = with_possible(texts, "doc_id", labels).filter("possible").drop("possible").join(labels, "doc_id")
    count = [F.sum((F.col("label") == x).cast("long")).alias(n) for x, n in enumerate(CLASSES)]
    return labelled.select("label", words.alias("word")).groupBy("word").agg(*count)


def most_frequent(counts: DataFrame, most: int, frequency: str = "ordinary + toxic") -> DataFrame:
    """The rows that occur often enough for at most ``most`` of them to be left.

    Rows that occur equally often stay or go together. The least frequency is
    read off the number of rows at each one, so no task sorts all rows.
    """
    occurs = F.expr(frequency)
    sizes = counts.groupBy(occurs.alias("occurs")).agg(F.count("*").alias("rows"))
    running = sizes.select("occurs", F.sum("rows").over(Window.orderBy(F.desc("occurs"))).alias("rows"))
    return counts.filter(occurs >= running.filter(F.col("rows") <= most).select(F.min("occurs")).scalar())


@dataclass
class ToxicityModel:
    """The table of :func:`word_counts`, its totals over all beginnings, and the calibration."""

    counts: DataFrame
    start: Place
    weights: np.ndarray = field(default_factory=lambda: np.zeros(TOP + 2))


class Place:
    """What follows one beginning of a word: the words there, and for either class its occurrences and kinds of next sign."""

    __slots__ = ("counts", "kinds", "words", "next")

    def __init__(self, counts: tuple[int, int] = (0, 0), kinds: tuple[int, int] = (0, 0), words: int = 0):
        self.counts, self.kinds, self.words, self.next = [*counts], [*kinds], words, {}

    def left(self, c: int) -> float:
        """The share of likelihood that class ``c`` leaves to the shared order."""
        return DISCOUNT * self.kinds[c] / self.counts[c] if self.counts[c] else 1.0

    def gain(self, after: Place | None) -> float:
        """``log(toxic / ordinary)`` of going on to ``after``, a place that no known word reaches if it is None."""
        if after is None:
            return math.log(self.left(1) / self.left(0))
        shared = after.words / self.words
        ordinary, toxic = (
            max(after.counts[c] - DISCOUNT, 0.0) / max(self.counts[c], 1) + self.left(c) * shared for c in (0, 1)
        )
        return math.log(toxic / ordinary)


def signs(word: str) -> list[str]:
    """The steps in which a word is told: its first letters at once, the others one by one, and its end."""
    return [word[:HEAD], *word[HEAD:], END]


def add_word(place: Place, steps: list[str], counts: tuple[int, int]) -> None:
    """Count a word at every place that it passes after ``place``."""
    for sign in steps:
        after = place.next.get(sign)
        if after is None:
            after = place.next[sign] = Place()
        for c in (0, 1):
            place.kinds[c] += not after.counts[c] and counts[c] > 0
            after.counts[c] += counts[c]
        after.words += 1
        place = after


def score_word(start: Place, first: Place | None, word: str) -> float:
    """The difference of a word's two log-likelihoods; ``first`` is the place after its first letters."""
    total, place = start.gain(first), first
    for sign in signs(word)[1:]:
        if place is None:
            break
        after = place.next.get(sign)
        total += place.gain(after)
        place = after
    return round(total * PARTS) / PARTS


def word_scores(words: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds ``score`` to different ``word``s; ``words`` has ``word, texts``.

    Words that begin alike are scored in one task, next to the known words that begin so.
    """
    start = model.start

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, top = None, Place()
        for batch in batches:
            found = []
            for word, texts, ordinary, toxic in zip(*(c.to_pylist() for c in batch.columns[1:])):
                if word[:HEAD] != head:
                    head, top = word[:HEAD], Place()
                if texts is None:
                    add_word(top, signs(word), (ordinary, toxic))
                else:
                    found.append((word, texts, score_word(start, top.next.get(head), word)))
            columns = zip(*found) if found else [()] * 3
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.float64()))], ["word", "texts", "score"])

    none = F.lit(None).cast("long")
    known = model.counts.select("word", none.alias("texts"), *CLASSES)
    both = known.union(words.select("word", "texts", none, none)).withColumn("head", F.substring("word", 1, HEAD))
    near = both.select("head", "word", "texts", *CLASSES).repartition("head").sortWithinPartitions("head", F.col("texts").isNotNull())
    return near.mapInArrow(scored, "word string, texts long, score double")


def words_of(text: str | None) -> Counter[str]:
    return Counter(WORDS.findall((text or "").lower()))


def with_features(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replaces ``text`` by ``features``: the highest scores among its different words, the mean over all words, and 1."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for text in batch.column(0):
                found.update(words_of(text.as_py()).keys())
            yield pa.record_batch([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "texts"])

    words = texts.select("text").mapInArrow(counted, "word string, texts long").groupBy("word").agg(F.sum("texts").alias("texts"))
    scores = stored(word_scores(words, model), "word-scores")
    common = most_frequent(scores, COMMON, "texts").select("word", "score").toArrow()
    shared = texts.sparkSession.sparkContext.broadcast(dict(zip(*(c.to_pylist() for c in common.columns))))
    kept = [c for c in texts.columns if c != "text"]
    fields = {"top": pa.list_(pa.float64()), "sum": pa.float64(), "size": pa.int64(), "rare": pa.list_(pa.string()), "times": pa.list_(pa.int64())}

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                own = {w: known[w] for w in words if w in known}
                rare = [w for w in words if w not in own]
                top = sorted(own.values(), reverse=True)[:TOP]
                rows.append((top, sum(x * words[w] for w, x in own.items()), words.total(), rare, [words[w] for w in rare]))
            columns = zip(*rows) if rows else [()] * len(fields)
            found = [pa.array(c, t) for c, t in zip(columns, fields.values(), strict=True)]
            yield pa.record_batch([*map(batch.column, ["row", *kept]), *found], ["row", *kept, *fields])

    numbered = texts.withColumn("row", F.monotonically_increasing_id()).select("row", *kept, "text")
    added = StructType.fromDDL("top array<double>, sum double, size long, rare array<string>, times array<long>")
    schema = StructType([*numbered.drop("text").schema, *added])
    found = stored(numbered.mapInArrow(measured, schema), "text-words")
    rare = found.select("row", F.inline(F.arrays_zip(F.col("rare").alias("word"), F.col("times").alias("n")))).join(scores, "word")
    highest = lambda x: F.slice(F.sort_array(x, asc=False), 1, TOP)
    more = rare.groupBy("row").agg(highest(F.collect_list("score")).alias("more_top"), F.sum(F.col("score") * F.col("n")).alias("more_sum"))
    none = F.array().cast("array<double>")
    top = highest(F.concat("top", F.coalesce("more_top", none)))
    mean = (F.col("sum") + F.coalesce("more_sum", F.lit(0.0))) / F.greatest("size", F.lit(1))
    padded = F.slice(F.concat(top, F.array_repeat(F.lit(0.0), TOP)), 1, TOP)
    return found.join(more, "row", "left").select(*kept, F.concat(padded, F.array(mean, F.lit(1.0))).alias("features"))


def calibrate(rows: np.ndarray, labels: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method. They are drawn to ``USUAL``, which decides if there are few rows."""
    weights = np.array(USUAL)
    for _ in range(rounds if len(rows) else 0):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (p - labels) + weights - USUAL
        bend = (rows * (p * (1 - p))[:, None]).T @ rows + np.eye(len(weights))
        weights -= np.linalg.solve(bend, slope)
    return weights


def counted_model(counts: DataFrame) -> ToxicityModel:
    """An uncalibrated model from :func:`word_counts`."""
    heads = counts.groupBy(F.substring("word", 1, HEAD)).agg(*(F.sum(c).alias(c) for c in CLASSES), F.count("*").alias("words"))
    sums = [F.coalesce(F.sum(c), F.lit(0)) for c in (*CLASSES, "words")]
    *counted, words, ordinary, toxic = heads.agg(*sums, *(F.count_if(F.col(c) > 0) for c in CLASSES)).first()
    return ToxicityModel(counts, Place(tuple(counted), (ordinary, toxic), words))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Counts from all labelled documents that are not held out, calibration on a bounded sample of others."""
    known = one_label(labels, "toxic").filter(~held_out(F.col("doc_id")))
    model = counted_model(stored(word_counts(docs, known.filter(~calibrated(F.col("doc_id")))), "word-counts"))
    sample = labelled_sample(docs, known.filter(calibrated(F.col("doc_id"))), SAMPLE)
    rows = sorted((r.features, r.label) for r in with_features(sample.select("text", "label"), model).collect())
    model.weights = calibrate(np.array([r[0] for r in rows]).reshape(-1, TOP + 2), np.array([r[1] for r in rows], float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``; a null text is scored as an empty one."""
    rows = with_features(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), model)
    total = sum(F.col("features")[i] * float(w) for i, w in enumerate(model.weights))
    score = 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), total))))
    return rows.withColumn("score", score).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of the documents below ``root``, learnt from its table ``labels``."""
    docs = read_table(spark, root, "documents")
    return score_toxicity(docs, toxicity_model(docs, read_table(spark, root, "labels")))
