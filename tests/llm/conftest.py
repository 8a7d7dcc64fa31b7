"""Invented documents with the odd rows that every job must take."""

import os

import numpy as np
import pytest

SYLLABLES = "ba do ki lo mu ne ra su ti vo".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def invented(seed: int, words: int) -> str:
    """Made-up prose: words of one to four syllables in sentences of ten."""
    r = np.random.default_rng(seed)
    made = ["".join(r.choice(SYLLABLES, r.integers(1, 5))) for _ in range(words)]
    return ". ".join(" ".join(made[i:i + 10]).capitalize() for i in range(0, words, 10)) + "."


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up rows: nulls, empty and very long texts, repeated rows, unusual characters."""
    long_text = invented(1, 20_000)
    return [(1, None, None, None, None), (2, "", "en", "a", 0), (3, " \n\t ", "en", "a", 3), (4, "word", None, "a", 4),
            (5, long_text, "en", "b", len(long_text)), (6, long_text, "en", None, len(long_text)),
            (7, "x" * 50_000, "de", "b", 50_000), (8, "don't 5×3 É é 中文。 <|endoftext|> •", "fr", "c", 30),
            (9, invented(2, 80), "en", "a", 0), (9, invented(2, 80), "en", "a", 0)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
