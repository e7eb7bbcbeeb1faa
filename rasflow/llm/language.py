"""Language identification by compression.

A text is compressed with one dictionary for each language, raw text in that
language. The dictionary that makes it smallest tells the language. Where the
runner-up is nearly as small, the answer is marked as not accepted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rasflow.llm.tables import held_out
from rasflow.sources.tables import read_table

UNKNOWN = "und"
#: Bytes of text in each dictionary, and documents and characters of each that it is made from.
DICTIONARY = 64 << 10
SAMPLE = 400
EXCERPT = 400
#: Texts are compressed in blocks of so many characters, so that a long text leans on the dictionary throughout.
BLOCK = 2_000
LEVEL = 9
#: Least margin of the best language over the next, as a share of the compressed size.
MARGIN = 0.02
WORDS = re.compile(r"[^\W\d_]+")


def language_samples(docs: DataFrame, sample: int = SAMPLE) -> dict[str, bytes]:
    """Dictionary text for each value of ``lang``, from some ``sample`` documents of it that are not held out.

    Of a longer document an excerpt from a place picked by hash is taken.
    """
    known = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string")).filter(
        "lang IS NOT NULL AND text IS NOT NULL"
    )
    known = known.filter(~held_out(F.col("doc_id")))
    sizes = known.groupBy("lang").agg(F.count("*").alias("documents"))
    place = F.xxhash64("doc_id", "text")
    start = F.pmod(place, F.greatest(F.length("text") - EXCERPT, F.lit(1))).cast("int") + 1
    share = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    picked = known.join(F.broadcast(sizes), "lang").filter(share * F.col("documents") < sample)
    found: dict[str, list[tuple[int, str]]] = {}
    for row in picked.select("lang", place.alias("place"), F.substring("text", start, F.lit(EXCERPT)).alias("part")).collect():
        found.setdefault(row.lang, []).append((row.place, row.part))
    return {
        lang: " ".join(letters(part) for _, part in sorted(parts)).encode("utf-8", "replace")[:DICTIONARY]
        for lang, parts in sorted(found.items())
    }


def letters(text: str) -> str:
    """The words of a text in lower case, without digits and signs, which tell nothing of its language."""
    return " ".join(WORDS.findall(text.lower()))


class Compressors:
    """A compressor for each language, ready to measure texts."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages = list(samples)
        self.coders = []
        # The format takes dictionaries of 8 bytes at least.
        for text in samples.values():
            dictionary = zstandard.ZstdCompressionDict(text.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            self.coders.append(
                zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_checksum=False)
            )

    def identify(self, text: str) -> tuple[str, float, bool]:
        """Language, score and whether the margin is wide enough."""
        if not self.coders:
            return UNKNOWN, 0.0, False
        text = letters(text)
        blocks = [text[i : i + BLOCK].encode("utf-8", "replace") for i in range(0, len(text), BLOCK)]
        sizes = np.array([sum(len(coder.compress(b)) for b in blocks) for coder in self.coders], float)
        best = int(sizes.argmin())
        more = sizes - sizes[best]
        score = 1 / np.exp2(-np.minimum(more, 500) / 4).sum()
        margin = np.partition(more, 1)[1] if len(more) > 1 else sizes[best]
        return self.languages[best], float(score), bool(margin >= MARGIN * sizes[best])


def identify_languages(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, accepted`` for every row of ``docs``.

    A null text or one without a letter is ``und`` with score 0. ``accepted`` is
    false where two languages compress the text nearly equally well.
    """

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = Compressors(samples)
        for batch in batches:
            found = [compressors.identify(t.as_py()) if t.is_valid else (UNKNOWN, 0.0, False) for t in batch.column(1)]
            columns = list(zip(*found)) or [[]] * 3
            kinds = (pa.string(), pa.float64(), pa.bool_())
            yield pa.record_batch([batch.column(0), *map(pa.array, columns, kinds)], ["doc_id", "lang_pred", "score", "accepted"])

    text = F.col("text").cast("string")
    rows = docs.select(F.col("doc_id").cast("long"), F.when(text.rlike(r"\p{L}"), text).alias("text"))
    found = rows.mapInArrow(identified, "doc_id long, lang_pred string, score double, accepted boolean")
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of the documents below ``root``, learnt from those of them that name theirs."""
    docs = read_table(spark, root, "documents")
    return identify_languages(docs, language_samples(docs))
