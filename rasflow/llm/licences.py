"""Licence notices in documents, by a trained paragraph classifier.

A sparse logistic regression over single words and word pairs tells the licence
family of a paragraph. It is trained on notices as projects write them, on parts
of those, and on ordinary paragraphs of the corpus as the class ``unknown``. A
family only counts if the paragraph also shares enough words with one of its
notices.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rasflow.llm.tables import id_or_last, id_or_null, stored, text_key
from rasflow.sources.tables import read_table

UNKNOWN = "unknown"
#: Short notices by licence family, as found in source files and on web pages.
NOTICES = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    ),
    "BSD": (
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
    ),
    "CC-BY": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
    ),
    "LGPL": ("This library is licensed under the GNU Lesser General Public License, version 2.1.",),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
    ),
    "MPL": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
}
#: Every notice has one of these; other paragraphs can't be confirmed.
MARKS = "(?i)licen[cs]e|redistribut|permission"
FEATURES = 1 << 12
#: Ordinary paragraphs that the unknown class is trained on, their greatest length, and copies of each notice against them.
SAMPLE = 1_000
LONGEST = 2_000
COPIES = 10
#: Least probability of a family, and least share of a notice's words that the paragraph must hold.
CERTAIN = 0.5
SHARED = 0.6


def paragraph_words(paragraph: Column) -> Column:
    return F.regexp_extract_all(F.lower(paragraph), F.lit(r"[\p{L}0-9]++(?:-[\p{L}0-9]++)*+"), F.lit(0))


def _features(paragraphs: DataFrame) -> DataFrame:
    """Adds ``words`` and the hashed words and word pairs of ``paragraph`` as ``features``."""
    worded = paragraphs.withColumn("words", paragraph_words(F.col("paragraph")))
    following = F.slice("words", F.lit(2), F.greatest(F.size("words") - 1, F.lit(0)))
    pairs = F.zip_with(F.slice("words", F.lit(1), F.size(following)), following, lambda a, b: F.concat_ws(" ", a, b))
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features")
    return hashing.transform(worded.withColumn("terms", F.concat("words", pairs))).drop("terms")


def _paragraphs(text: Column) -> Column:
    return F.split(text, r"[\n\r]+")


def licence_classifier(docs: DataFrame, sample: int = SAMPLE) -> LogisticRegressionModel:
    """Train on all notices, whole and without their first or last words, and on ``sample`` paragraphs of ``docs``."""
    spark = docs.sparkSession
    rows = []
    for label, notices in enumerate(NOTICES.values(), start=1):
        for words in map(str.split, notices):
            cuts = {(0, 0), (1, 0), (0, 1), (2, 0), (0, 2)} if len(words) > 5 else {(0, 0)}
            rows += [(" ".join(words[a : len(words) - b]), float(label)) for a, b in sorted(cuts)] * COPIES
    notices = spark.createDataFrame(rows, "paragraph string, label double")
    # One paragraph for each of ``sample`` hash values: each task sends no more than that many, and no task gets them all.
    first = docs.select(F.element_at(_paragraphs(F.col("text")), 1).alias("paragraph"), F.xxhash64("text").alias("order"))
    fitting = first.filter((F.length("paragraph") <= LONGEST) & ~F.col("paragraph").rlike(MARKS))
    picked = fitting.groupBy(F.pmod("order", F.lit(sample))).agg(F.min(F.struct("order", "paragraph")).alias("least"))
    ordinary = picked.select("least.paragraph", F.lit(0.0).alias("label"))
    training = stored(_features(notices.union(ordinary)).select("label", "features"), "notices")
    return LogisticRegression(maxIter=40, regParam=0.001, family="multinomial").fit(training)


def find_licences(docs: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Licence families that every row of ``docs`` names.

    Returns ``doc_id, licences, n_notices, n_unknown``: the families in
    alphabetical order, comma-joined, or null; the paragraphs with a family; and
    those that speak of a licence but match none. Null and empty texts have none.
    """
    texts = docs.select(
        id_or_last(F.col("doc_id")).alias("id"), text_key(F.col("text")).alias("text_key"), F.col("text").cast("string").alias("text")
    )
    marked = F.when(F.col("text").rlike(MARKS), F.filter(_paragraphs(F.col("text")), lambda p: p.rlike(MARKS)))
    found = stored(texts.select("id", "text_key", marked.alias("marked")), "marked-paragraphs")
    paragraphs = found.select("id", "text_key", F.explode("marked").alias("paragraph")).distinct()
    scored = model.transform(_features(paragraphs)).withColumn("probability", F.array_max(vector_to_array("probability")))
    families = F.element_at(F.array(*map(F.lit, (UNKNOWN, *NOTICES))), (F.col("prediction") + 1).cast("int"))
    notices = [F.array(*(F.array_distinct(paragraph_words(F.lit(n))) for n in texts)) for texts in NOTICES.values()]
    own = F.element_at(F.array(F.array().cast("array<array<string>>"), *notices), (F.col("prediction") + 1).cast("int"))
    shared = F.exists(own, lambda n: F.size(F.array_intersect(n, F.col("words"))) >= SHARED * F.size(n))
    family = F.when((F.col("prediction") > 0) & (F.col("probability") >= CERTAIN) & shared, families)
    by_row = (
        scored.select("id", "text_key", family.alias("family"))
        .groupBy("id", "text_key")
        .agg(
            F.array_sort(F.collect_set("family")).alias("families"),
            F.count("family").alias("n_notices"),
            F.count_if(F.col("family").isNull()).alias("n_unknown"),
        )
    )
    return found.join(by_row, ["id", "text_key"], "left").select(
        id_or_null(F.col("id")).alias("doc_id"),
        F.nullif(F.array_join("families", ","), F.lit("")).alias("licences"),
        F.coalesce("n_notices", F.lit(0)).alias("n_notices"),
        F.coalesce("n_unknown", F.lit(0)).alias("n_unknown"),
    )


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in the documents below ``root``."""
    docs = read_table(spark, root, "documents")
    return find_licences(docs, licence_classifier(docs))
