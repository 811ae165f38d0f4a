"""Quality scores: logistic regression over hashed word n-grams.

Tokens are runs of word characters or of punctuation.  Features are hashed single
tokens and pairs, and pairs of a token with an equal one a fixed distance before
it, which all share a feature per distance and so show repetition of any words.
A text's score is a sparse dot product of its n-gram shares with weights learnt
by follow-the-regularised-leader updates.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from catalog_enrich.llm.linear import FollowTheLeader, sigmoid
from catalog_enrich.llm.samples import fit_weights, labelled_sample
from catalog_enrich.llm.text_tasks import map_texts

TOKEN = re.compile(rb"[0-9A-Za-z_\x80-\xff]+|[^\s0-9A-Za-z_\x80-\xff]+")
FEATURE_BITS = 18
#: Distances at which equal tokens count as repetition.
REPEATS = range(1, 17)
#: Shares are small numbers; this brings them to the size that the learner's settings suit.
SCALE = 4.0
_MIX = np.uint64(0x9E3779B97F4A7C15)


def ngrams(text: str) -> tuple[np.ndarray, int]:
    """Feature numbers of all n-grams of a text, repeats included, and its number of tokens."""
    tokens = TOKEN.findall(text.encode("utf-8", "surrogatepass"))
    words = np.fromiter(map(zlib.crc32, tokens), dtype=np.uint64, count=len(tokens))
    parts = [words, words[:-1] * np.uint64(31) + words[1:] + np.uint64(7)]
    parts += [np.full(np.count_nonzero(words[k:] == words[:-k]), k, dtype=np.uint64) for k in REPEATS if k < len(words)]
    numbers = (np.concatenate(parts) * _MIX) >> np.uint64(64 - FEATURE_BITS)
    return np.maximum(numbers, 1).astype(np.int32), len(tokens)


def _example(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features and their values; feature 0 is the bias."""
    numbers, tokens = ngrams(text)
    numbers, counts = np.unique(numbers, return_counts=True)
    return np.append(numbers, 0).astype(np.int32), np.append(SCALE * counts / max(1, tokens), SCALE)


def fit_quality(docs: DataFrame, labels: DataFrame, allowed: Column | None = None, label: str = "quality",
                most: int = 10_000, id_col: str = "doc_id", text_col: str = "text") -> dict[int, float]:
    """Fit the classifier on at most ``most`` labelled documents; ``allowed`` restricts the rows of ``labels``.

    Without any label the model is empty and scores every text 0.5.
    """
    def fit(rows: pd.DataFrame) -> np.ndarray:
        examples = [(np.asarray(n, dtype=np.int32), np.asarray(v), float(y))
                    for n, v, y in zip(rows["numbers"], rows["values"], rows["label"], strict=True)]
        return FollowTheLeader(1 << FEATURE_BITS, alpha=2.0, l1=0.05).fit(examples, passes=3).weights()

    features = StructType([StructField("numbers", ArrayType(IntegerType())),
                           StructField("values", ArrayType(DoubleType()))])
    sample = labelled_sample(docs, labels, label, most, allowed, id_col, text_col)
    return fit_weights(sample, features, lambda: _example, fit)


def score_quality(docs: DataFrame, model: dict[int, float], keep: list[str], text_col: str = "text") -> DataFrame:
    """``row`` (struct of the ``keep`` columns) and ``found.score`` from 0 (junk) to 1 of every text.

    A null or empty text gets the score of a text without n-grams.
    """
    def start():
        weights = np.zeros(1 << FEATURE_BITS)
        weights[list(model)] = list(model.values())

        def score(text: str) -> tuple[float]:
            numbers, tokens = ngrams(text)
            return (float(sigmoid(SCALE * (weights[0] + weights[numbers].sum() / max(1, tokens)))),)

        return score

    return map_texts(docs, text_col, keep, StructType([StructField("score", DoubleType())]), start)
