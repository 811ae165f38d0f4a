from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def piece_model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.fixture
def texts(spark):
    """Made-up documents: nulls, empty and very long texts, repeated rows, and columns named like results."""
    rows = [(1, "a b"), (2, "ab"), (3, None), (4, ""), (5, " \n"), (5, " \n"), (None, "ab  c"), (7, "abc"),
            (8, "long text " * 20_000), (9, "LONG text " * 20_000), (10, "über 日本 \x0b x")]
    rows += [(100 + i, "the same words again") for i in range(60)]
    return spark.createDataFrame([(i, t, "x", 0.5) for i, t in rows], "doc_id long, text string, found string, score double")
