"""Small tables for the tests of the corpus operators."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def sentences():
    """Makes up texts of invented words from a seeded vocabulary."""

    def make(seed: int, n: int, vocabulary: int = 400) -> str:
        rng = random.Random(seed)
        return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))

    return make


@pytest.fixture()
def documents(spark):
    """A documents table from (doc_id, text) pairs, with columns that nothing asks for."""

    def make(rows):
        data = [(i, t, "en", f"src{(i or 0) % 3}", "row") for i, t in rows]
        return spark.createDataFrame(data, "doc_id long, text string, lang string, source string, n_words string")

    return make
