"""Texts made up for the tests."""

from __future__ import annotations

import random


def made_up_text(seed: int, words: int = 120) -> str:
    """Words drawn at random, made up for the tests."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 8))) for _ in range(words)) + "."
