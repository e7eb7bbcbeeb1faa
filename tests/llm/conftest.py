"""Invented documents with the odd rows that every corpus operator must bear."""

from __future__ import annotations

import pytest
from made_up import made_up_text

DOCS = "doc_id long, text string, lang string, source string, n_chars long, copies int, key_0 string, label string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    long_text = made_up_text(1, 20_000)
    rows = [
        (1, made_up_text(2)),
        (2, made_up_text(2)),
        (2, made_up_text(2)),
        (3, None),
        (4, ""),
        (None, made_up_text(3)),
        (None, None),
        (5, " \t\n"),
        (6, long_text),
        (7, long_text + " tail"),
        (8, made_up_text(2).replace(" ", "\n\t")),
        (9, "ß Ünïcode 漢字 \U0001f600"),
    ]
    full = [(i, t, "en" if t and n % 2 else None, None if n % 3 else "a", None, 1, "x", "y") for n, (i, t) in enumerate(rows)]
    return spark.createDataFrame(full, DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
