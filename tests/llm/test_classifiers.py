"""Quality and toxicity scores: accuracy on documents whose labels were held out."""

from __future__ import annotations

import os

import numpy as np
import pytest

from catalog_enrich.llm import jobs, quality, toxicity


@pytest.mark.parametrize("job, label, least", [(jobs.score_quality, "quality", 0.97), (jobs.score_toxicity, "toxic", 0.93)])
def test_held_out_accuracy(spark, data_root, job, label, least):
    base = os.path.join(data_root, "sf0.1")
    scores = job(spark, base)
    assert scores.count() == spark.read.parquet(f"{base}/documents.parquet").count()
    held = scores.filter("held_out").join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id")
    right = held.selectExpr(f"avg(cast(predicted = {label} as int))").first()[0]
    assert right >= least


def test_toxic_texts_are_found_in_every_language(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    toxic = (jobs.score_toxicity(spark, base).filter("held_out")
             .join(spark.read.parquet(f"{base}/labels.parquet").filter("toxic = 1"), "doc_id")
             .join(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang"), "doc_id"))
    found = {r.lang: (r.n, r.hits) for r in toxic.groupBy("lang").agg({"*": "count", "predicted": "sum"})
             .toDF("lang", "n", "hits").collect()}
    assert sum(hits for _, hits in found.values()) >= 0.77 * sum(n for n, _ in found.values())
    assert all(hits >= 0.4 * n for n, hits in found.values())


def test_small_groups_of_toxic_texts():
    # Made-up term numbers: 1,000 toxic texts share one term, four have another, and one has none of its own.
    texts = [np.array([0, 100])] * 1000 + [np.array([0, 200])] * 4 + [np.array([0])] * 3001
    labels = np.array([1] * 1005 + [0] * 3000)
    for most in (400, 1):
        assert {100, 200} <= set(toxicity.induce_voters(texts, labels, most=most))
    votes = np.array([[100 in t, 200 in t] for t in texts], dtype=float)
    assert (toxicity.label_posteriors(votes, labels)[:1005] > 0.5).all()


def test_voters_overrule_a_wrong_label_and_silence_does_not():
    # Made-up votes: two terms mark toxic texts, a third one says little; one clean label is wrong.
    votes = np.array([[1, 0, 0]] * 200 + [[0, 1, 0]] * 200 + [[0, 0, 1]] * 60 + [[0, 0, 0]] * 2000 + [[1, 1, 0]], dtype=float)
    labels = np.array([1] * 400 + [1, 0] * 30 + [0] * 1999 + [1, 0])
    posterior = toxicity.label_posteriors(votes, labels)
    assert posterior[-1] > 0.9
    assert np.array_equal(posterior[:-1] > 0.5, labels[:-1] == 1)
    assert np.array_equal(posterior[460:-1], labels[460:-1])


def test_odd_rows_and_no_labels(spark, texts):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for fit, score in ((quality.fit_quality, quality.score_quality), (toxicity.fit_toxicity, toxicity.score_toxicity)):
        model = fit(texts, labels)
        assert model == {}
        assert {r[0] for r in score(texts, model, texts.columns).select("found.score").collect()} == {0.5}
