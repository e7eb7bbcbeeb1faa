"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, root)`` and returns the documents it keeps.
:func:`run` writes every stage's result to the shared folder before the next
one reads it, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rasflow.llm.decontaminate import drop_leaks
from rasflow.llm.exact_dedup import drop_exact_copies, new_index
from rasflow.llm.mixing import mix
from rasflow.llm.quality import keep_quality, quality_model
from rasflow.llm.simhash import drop_near_duplicates
from rasflow.llm.tables import stored
from rasflow.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of low quality."""
    return keep_quality(docs, quality_model(docs, read_table(spark, root, "labels")))


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_copies(docs, new_index(spark))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def keep_clean_of_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_leaks(docs, read_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights; ``copy`` numbers the repeats."""
    return mix(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("exact copies", keep_distinct_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", keep_clean_of_benchmarks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
