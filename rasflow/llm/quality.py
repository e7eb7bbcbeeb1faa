"""Quality scores by attention-based multiple-instance learning (Ilse et al., 2018).

A document is a bag of passages. Every passage is encoded from how it is
written: kinds of characters, length and repetition of words. Gated attention
weighs the encoded passages, and the document is scored by their weighted
mean. Only documents are labelled; training finds out which passages matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rasflow.llm.tables import held_out, labelled_sample, one_label
from rasflow.sources.tables import read_table

PASSAGE = 600
#: Labelled documents of either class that the model is fitted on.
SAMPLE = 3_000
THRESHOLD = 0.7
KINDS = 10
FEATURES = KINDS + 5


def _kinds() -> np.ndarray:
    """Kind of each character code up to 65,535; the last kind also stands for all codes above, which are mostly emoji."""
    kinds = np.full(1 + (1 << 16), 9, np.uint8)
    for code in range(1 << 16):
        c = chr(code)
        kinds[code] = (
            1 if c.isupper() else 0 if c.isalpha() else 2 if c.isdigit() else 3 if c == "\n" else 4 if c.isspace()
            else 5 if c in ".,;:?'-()" else 6 if c in "|\t/\\_=<>{}[]" else 7 if c in "#$%&*@^~+" else 8 if c == "!" else 9
        )
    return kinds


CHARACTER_KINDS = _kinds()


def passages(text: str | None) -> np.ndarray:
    """A row of features for each passage of the whole text; an empty text is one empty passage."""
    text = text or ""
    parts = [text[i : i + PASSAGE] for i in range(0, max(1, len(text)), PASSAGE)]
    if len(parts) > 1 and len(parts[-1]) < PASSAGE // 3:
        parts[-2:] = [parts[-2] + parts[-1]]
    rows = np.zeros((len(parts), FEATURES), np.float32)
    for row, part in zip(rows, parts):
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        row[:KINDS] = np.bincount(CHARACTER_KINDS[np.minimum(codes, 1 << 16)], minlength=KINDS) / max(1, len(codes))
        words = part.split()
        if words:
            row[KINDS:] = (
                len(set(words)) / len(words),
                sum(map(str.__eq__, words, words[1:])) / len(words),
                min(20.0, len(part) / len(words)) / 10,
                len(set(part)) / 60,
                min(len(words), 100) / 100,
            )
    return rows


@dataclass
class AttentionModel:
    """Encoder, gated attention and classifier; ``weights`` are its arrays in the order of :meth:`forward`."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def forward(self, rows: np.ndarray, starts: np.ndarray) -> tuple:
        encode, encode_0, attend, gate, weigh, judge, judge_0 = self.weights
        sizes = np.diff(np.append(starts, len(rows)))
        bag = np.repeat(np.arange(len(starts)), sizes)
        x = (rows - self.mean) / self.scale
        h = np.tanh(x @ encode + encode_0)
        a, g = np.tanh(h @ attend), 1 / (1 + np.exp(-np.clip(h @ gate, -30, 30)))
        raw = (a * g) @ weigh
        e = np.exp(raw - np.maximum.reduceat(raw, starts)[bag])
        share = e / np.add.reduceat(e, starts)[bag]
        z = np.add.reduceat(h * share[:, None], starts)
        score = 1 / (1 + np.exp(-np.clip(z @ judge + judge_0, -30, 30)))
        return x, h, a, g, share, z, score, bag

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of label 1 for each text."""
        found = []
        for at in range(0, len(texts), 256):
            bags = [passages(t) for t in texts[at : at + 256]]
            starts = np.cumsum([0, *map(len, bags[:-1])])
            found.append(self.forward(np.concatenate(bags), starts)[6])
        return np.concatenate(found) if found else np.empty(0)

    def gradients(self, rows: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        _, _, attend, gate, weigh, judge, _ = self.weights
        x, h, a, g, share, z, score, bag = self.forward(rows, starts)
        off = (score - labels) / len(labels)
        to_z = off[:, None] * judge
        to_share = (h * to_z[bag]).sum(axis=1)
        to_raw = share * (to_share - np.add.reduceat(share * to_share, starts)[bag])
        to_a = to_raw[:, None] * weigh * g * (1 - a * a)
        to_g = to_raw[:, None] * weigh * a * g * (1 - g)
        to_h = (share[:, None] * to_z[bag] + to_a @ attend.T + to_g @ gate.T) * (1 - h * h)
        return [x.T @ to_h, to_h.sum(axis=0), h.T @ to_a, h.T @ to_g, (a * g).T @ to_raw, z.T @ off, off.sum(keepdims=True)]


def fit(bags: list[np.ndarray], labels: list[int], rounds: int = 400, seed: int = 5) -> AttentionModel:
    """Train on bags of passages with Adam; with no labelled document the model scores 0.5."""
    random = np.random.default_rng(seed)
    hidden, gates = 24, 12
    shapes = [(FEATURES, hidden), (hidden,), (hidden, gates), (hidden, gates), (gates,), (hidden,), (1,)]
    weights = [random.normal(0, 0.3, s) if i not in (1, 6) else np.zeros(s) for i, s in enumerate(shapes)]
    if not len(labels):
        weights[5][:] = 0
        return AttentionModel(np.zeros(FEATURES), np.ones(FEATURES), weights)
    every = np.concatenate(bags)
    model = AttentionModel(every.mean(axis=0), every.std(axis=0) + 0.01, weights)
    wanted = np.asarray(labels, float)
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, rounds + 1):
        picked = random.choice(len(bags), min(512, len(bags)), False)
        chosen = [bags[i] for i in picked]
        slopes = model.gradients(np.concatenate(chosen), np.cumsum([0, *map(len, chosen[:-1])]), wanted[picked])
        for w, s, m, v in zip(weights, slopes, first, second):
            s = s + 1e-4 * w
            m += 0.1 * (s - m)
            v += 0.001 * (s * s - v)
            w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def quality_model(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> AttentionModel:
    """Fit on up to ``most`` documents of either quality label, none of them held out."""
    known = one_label(labels, "quality").filter(~held_out(F.col("doc_id")))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = pa.array([passages(t.as_py()).tobytes() for t in batch.column(1)], pa.binary())
            yield pa.record_batch([batch.column(0), bags, batch.column(2)], ["doc_id", "bag", "label"])

    sample = labelled_sample(docs, known, most).mapInArrow(encoded, "doc_id long, bag binary, label int")
    rows = sorted((r.doc_id, bytes(r.bag), r.label) for r in sample.collect())
    return fit([np.frombuffer(r[1], np.float32).reshape(-1, FEATURES) for r in rows], [r[2] for r in rows])


def score_quality(docs: DataFrame, model: AttentionModel, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``; a null text is scored as an empty one."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.scores(batch.column(1).to_pylist()), pa.float64())
            yield pa.record_batch([batch.column(0), scores], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scored, "doc_id long, score double")
    return rows.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def keep_quality(docs: DataFrame, model: AttentionModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``; no shuffle is needed."""
    text = docs.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.scores(batch.column(text).to_pylist()) >= threshold))

    return docs.mapInArrow(kept, docs.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of the documents below ``root``, learnt from its table ``labels``."""
    docs = read_table(spark, root, "documents")
    return score_quality(docs, quality_model(docs, read_table(spark, root, "labels")))
