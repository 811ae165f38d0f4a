"""Supplier categories learnt from descriptions, for rows that have none.

A naive Bayes model over hashed words and word pairs: its size depends on the number
of categories alone, and training is one aggregation over the labelled rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_enrich.functions.text import trim_ws

FEATURES = 1 << 14
#: Every fifth row of a file is kept from training, to measure the predictions.
HOLD_OUT = 5


def category_label(category: Column) -> Column:
    """A category in lower case with single spaces; null if it has no text."""
    return F.nullif(F.lower(F.regexp_replace(trim_ws(category), r"(?U)\s+", " ")), F.lit(""))


def _terms(description: Column) -> Column:
    words = F.regexp_extract_all(F.lower(F.coalesce(description, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0))),
                       lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, F.filter(pairs, lambda p: p.contains(" ")))


def predict_missing_categories(inventory: DataFrame) -> DataFrame:
    """A predicted category for every row without one, and for the held-out rows that have one.

    Equal descriptions get equal predictions.  Without any labelled row to learn
    from, predictions are null.
    """
    label = category_label(F.col("category_description"))
    rows = inventory.select("source_filename", "row_number", "product_description", label.alias("label")).withColumn(
        "held_out", F.coalesce(F.col("label").isNotNull() & (F.col("row_number") % HOLD_OUT == 0), F.lit(False)))
    wanted = rows.filter("held_out or label is null")
    known = (rows.filter("label is not null and not held_out").groupBy("product_description", "label")
             .agg(F.count(F.lit(1)).cast("double").alias("weight"))
             .withColumn("terms", _terms(F.col("product_description"))))
    if known.isEmpty():
        return wanted.withColumn("predicted", F.lit(None).cast("string"))
    # Ties in frequency are broken by name, so labels get the same numbers each time.
    names = StringIndexer(inputCol="label", outputCol="label_number", stringOrderType="alphabetAsc").fit(known)
    learner = Pipeline(stages=[HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True),
                               NaiveBayes(labelCol="label_number", weightCol="weight", predictionCol="number")])
    model = learner.fit(names.transform(known))
    named = IndexToString(inputCol="number", outputCol="predicted", labels=names.labels)
    scored = named.transform(model.transform(wanted.withColumn("terms", _terms(F.col("product_description")))))
    return scored.select(*wanted.columns, "predicted")
