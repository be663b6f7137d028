import random

import pytest


@pytest.fixture
def prose():
    """Made-up texts of random words, the same for each seed."""

    def make(words: int, seed: int) -> str:
        draw = random.Random(seed)
        return " ".join("".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(2, 7))) for _ in range(words))

    return make


@pytest.fixture
def documents(spark):
    """A documents table with a column whose name operators might use inside."""

    def make(rows):
        return spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, source string, key string")

    return make
