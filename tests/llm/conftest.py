"""Small documents for the corpus tests, odd ones included."""

from __future__ import annotations

import random
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))

from llm_samples import SCHEMA, sentence


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts, **columns):
        rows = [(i, t, None, f"s{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
        docs = spark.createDataFrame(rows, SCHEMA)
        return docs.withColumns(columns) if columns else docs
    return make


@pytest.fixture(scope="session")
def odd_texts() -> list:
    """Null, empty and blank texts, repeats, a very long text and one very long word."""
    rng = random.Random(5)
    base = sentence(rng, "aa", 60)
    return [None, "", " \t\n", base, base, base.replace(" ", "  \n"), base + " more", "Ab", "x" * 50_000,
            sentence(rng, "bb", 30_000), "ß ü 漢字 \U0001F600 \x00 nul", None, "", "A b c", "a B  c"]
