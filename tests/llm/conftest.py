"""Fixtures of the corpus tests: made-up rows with nulls, repeats, odd characters and very long texts, and the tokenizer files."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, shard string, length string"


def made_up_documents() -> list[tuple]:
    """Invented texts; the last two columns only clash with names that the jobs use."""
    rng = random.Random(2)
    words = "alpha beta Gamma delta, épsilon zeta. it's 42 naïve <|endoftext|> ÄRGER 中文 🙂 x1".split()
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice([1, 5, 40, 300]))) for _ in range(60)]
    texts += ["", None, " ", "\n\t", "a  b", " lead", "trail ", "a \n b", "x" * 3000, "é\u0301 \u0301", "word " * 40000, "<s> <0x41> ▁"]
    texts += texts[:8] + [texts[0].replace(" ", "\n"), texts[1] + " ", texts[1] + "  "] + ["same text"] * 40
    rows = [(5000 - 3 * i, t, "s", "l") for i, t in enumerate(texts)]
    return [*rows, rows[0], rows[3], (None, texts[5], None, None), (None, None, None, None)]


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return made_up_documents()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizers() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
