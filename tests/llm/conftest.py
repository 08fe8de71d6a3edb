"""Helpers for the corpus tests; all texts in them are made up."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in ("ba", "ko", "li", "mu", "ne", "ra", "so", "ti") for b in ("den", "fal", "gor", "hin", "jas", "kel")]


@pytest.fixture(scope="session")
def prose():
    """A function from a seed and a number of words to sentences of invented words."""

    def write(seed: int, words: int = 60) -> str:
        rng = random.Random(seed)
        out = [rng.choice(WORDS) + rng.choice(("", "", "s", "t")) for _ in range(words)]
        return " ".join(w + ("." if k % 9 == 8 else "") for k, w in enumerate(out))

    return write
