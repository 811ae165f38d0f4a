"""The operators with production parameters, applied to the tables of a folder.

Each job takes ``(spark, base_dir)``, reads whole tables and returns one row per
row of the table it is about.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_enrich.llm import (decontamination, exact_dedup, html_text, license_scan, quality, secret_scan,
                                sentence_pieces, simhash, token_counts, toxicity)

#: File of the tokenizer folder whose pieces are counted and encoded.
PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Fold of a document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _scores(scored: DataFrame, held_out: Column) -> DataFrame:
    """Classifier results with the documents whose labels the model has never seen marked."""
    return scored.select("row.doc_id", "found.score").select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def score_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out from learning."""
    docs = _table(spark, base_dir, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, base_dir, "labels"), allowed=_fold(5) != 0)
    return _scores(toxicity.score_toxicity(docs, model, ["doc_id"]), _fold(5) == 0)


def score_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out from learning."""
    docs = _table(spark, base_dir, "documents")
    model = quality.fit_quality(docs, _table(spark, base_dir, "labels"), allowed=_fold(3) != 1)
    return _scores(quality.score_quality(docs, model, ["doc_id"]), _fold(3) == 1)


def deduplicate_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the one that stays of its group of equal texts."""
    found = exact_dedup.deduplicate_exact(_table(spark, base_dir, "documents"))
    return found.select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint (hex) and near-duplicate component of every document."""
    found = simhash.near_duplicates(_table(spark, base_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def _piece_model() -> str:
    """The model file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def count_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words and word-piece tokens of every document."""
    vocabulary = token_counts.read_vocabulary(_piece_model())
    found = token_counts.count_tokens(_table(spark, base_dir, "documents"), vocabulary, ["doc_id"])
    return found.select("row.doc_id", "found.*")


def scan_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences that every document states."""
    return license_scan.scan_licenses(_table(spark, base_dir, "documents"), ["doc_id"]).select("row.doc_id", "found.*")


def encode_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding them."""
    with open(_piece_model(), "rb") as file:
        found = sentence_pieces.encode_texts(_table(spark, base_dir, "documents"), file.read(), ["doc_id"])
    return found.select("row.doc_id", "found.*")


def find_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark text in every document, by windows of ten words."""
    found = decontamination.find_contamination(_table(spark, base_dir, "documents"),
                                               _table(spark, base_dir, "benchmark"), ["doc_id"], window=10)
    hit = decontamination.hit_words("found.spans")
    return found.select("row.doc_id", "found.n_words", hit.alias("n_hit"),
                        F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))


def extract_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    found = html_text.extract_text(_table(spark, base_dir, "pages"), ["page_id", "url"])
    return found.select("row.page_id", "row.url", "found.text", "found.n_chars")


def find_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts of the basic kinds, and all spans as ``kind:start:end``."""
    found = secret_scan.find_secrets(_table(spark, base_dir, "documents"), ["doc_id"])
    secrets, basic = F.col("found.secrets"), ("assign", "access", "hex")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("row.doc_id", *map(number, basic),
                        F.sha2(listed(F.filter(secrets, lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
                        listed(secrets).alias("spans"))
