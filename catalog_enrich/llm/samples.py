"""Bounded samples of labelled texts, and model fitting in one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from catalog_enrich.llm.text_tasks import map_texts, quoted


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, allowed: Column | None = None,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``text`` and ``label`` (0 or 1) of at most ``most`` labelled documents, picked by a hash of the id.

    ``allowed`` is a condition on the rows of ``labels``.  Rows without a label are left out.
    """
    known = labels if allowed is None else labels.filter(allowed)
    picked = (known.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(label)).cast("int").alias("label"))
              .filter(F.col("label").isin(0, 1)).distinct()
              .orderBy(F.xxhash64("id"), "id", "label").limit(most))
    texts = docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text_col)).alias("text"))
    return texts.join(F.broadcast(picked), "id")


def fit_weights(sample: DataFrame, features: StructType, start: Callable[[], Callable[[str], tuple]],
                fit: Callable[[pd.DataFrame], np.ndarray]) -> dict[int, float]:
    """Compute features of a bounded sample everywhere and fit a linear model on them in one task.

    Returns the weights that are not zero.  The order of the rows does not depend on the cluster.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"id": [], "label": [], **{c: [] for c in features.names}}), *batches])
        weights = fit(rows.sort_values(["id", "label"], kind="stable").reset_index(drop=True))
        used = np.flatnonzero(weights)
        yield pd.DataFrame({"numbers": [used.astype(float)], "weights": [weights[used]]})

    found = map_texts(sample, "text", ["id", "label"], features, start).select("row.*", "found.*")
    result = StructType([StructField(c, ArrayType(DoubleType())) for c in ("numbers", "weights")])
    row = found.repartition(1).mapInPandas(run, result).first()
    return {int(k): w for k, w in zip(row.numbers, row.weights, strict=True)}
