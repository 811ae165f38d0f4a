"""Each stage of the corpus pipeline on documents made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def prose():
    chance = random.Random(5)
    vocabulary = ["".join(chance.choices("etaoinshr", k=chance.randint(2, 8))) for _ in range(2_000)]
    return lambda n: " ".join(chance.choices(vocabulary, k=n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA)


def kept(df):
    assert df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)


def test_near_copies_go_whatever_their_ids(spark, prose):
    """Of a near copy one stays; documents that only share its id are all kept."""
    long, other, third = prose(3_000), prose(300), prose(300)
    copy = long + " end"
    rows = [(1, long), (2, copy), (2, other), (1, third), (None, prose(200)), (3, None)]
    found = kept(corpus_pipeline.drop_near_copies(spark, table(spark, rows), ""))
    assert len(found) == 5 and len({(1, long), (2, copy)} & set(found)) == 1
    assert set(found) >= set(rows[2:])


def test_copies_go(spark, prose):
    text, other = prose(50), prose(50)
    rows = [(1, text), (2, text.replace(" ", "  ")), (3, other), (4, None), (5, "")]
    assert kept(corpus_pipeline.drop_copies(spark, table(spark, rows), "")) == [(2, rows[1][1]), (3, other), (4, None)]


def test_benchmark_text_goes(spark, prose, tmp_path):
    passage, clean = prose(20), prose(100)
    spark.createDataFrame([("a", passage), ("b", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, f"{clean} {passage} {clean}"), (2, clean), (2, None)]
    assert kept(corpus_pipeline.drop_contaminated(spark, table(spark, rows), str(tmp_path))) == [(2, clean), (2, None)]


def test_junk_goes_and_clean_documents_stay(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    stay = {i for i, _ in kept(corpus_pipeline.keep_good(spark, docs, sf001))}
    good, bad = ({i for i, q in labels.items() if q == want} for want in (1, 0))
    assert len(good & stay) >= 0.97 * len(good) and len(bad & stay) <= 0.1 * len(bad)


def test_encoding_gives_ids(spark, prose):
    found = corpus_pipeline.encode(spark, table(spark, [(1, prose(10)), (2, None)]), "").collect()
    assert {r.doc_id: bool(r.ids) for r in found} == {1: True, 2: False}
