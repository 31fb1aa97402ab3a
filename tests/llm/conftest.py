"""Small document tables for the operator tests; all texts are made up for the tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text) pairs, with the other stored columns beside them."""

    def build(rows):
        rows = [(i, t, "en", "made-up", None if t is None else len(t)) for i, t in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return build


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
