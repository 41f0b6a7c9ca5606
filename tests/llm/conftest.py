"""Made-up texts shared by the tests of the text operators."""

import random

import pytest


@pytest.fixture
def invent():
    """``invent(n, seed)``: n made-up words, the same for the same seed."""
    def words(n, seed, letters="abcdefghij"):
        rng = random.Random(seed)
        return ["".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(n)]
    return words
