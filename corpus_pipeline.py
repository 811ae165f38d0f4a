"""A training corpus from raw documents, in stages.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents it keeps,
with their columns; the last one returns token ids.  ``run`` writes the outcome of
each stage to the shared folder and reads it again for the next one, so that a lost
executor costs part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_enrich.llm import decontamination, exact_dedup, jobs, quality, sentence_pieces, simhash
from catalog_enrich.session import new_run_dir, shared_dir


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for junk."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels), docs.columns)
    return scored.filter("found.score >= 0.5").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.deduplicate_exact(docs, keep=docs.columns).filter("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document, the first in the table, of each group of near duplicates.

    Rows are told apart by a number of their own, so an id that several documents share costs none of them.
    """
    shared_dir(spark)
    # Written before use: the numbers would change if they were given out again.
    rows = docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")).checkpoint()
    groups = simhash.near_duplicates(rows.select("number", "row.text"), "number", shingle_words=3, max_bits=2)
    dropped = groups.filter("id != component_id").select(F.col("id").alias("number"))
    return rows.join(dropped, "number", "left_anti").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold benchmark text."""
    benchmark = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    found = decontamination.find_contamination(docs, benchmark, docs.columns)
    return found.filter(F.size("found.spans") == 0).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL), "rb") as file:
        found = sentence_pieces.encode_texts(docs, file.read(), ["doc_id"])
    return found.select("row.doc_id", "found.*")


STAGES = [
    ("quality_classifier", keep_good),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
