"""A description that very many rows have is joined to its reply by many tasks."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from catalog_enrich.operators import extraction


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_of_a_frequent_description_are_joined_in_pieces(spark):
    # Rows and replies made up for the test: one description has 100 rows, one is missing, one is rare.
    texts = ["Chuck Roll"] * 100 + [None] * 40 + ["Flat Iron", "Ribeye"]
    rows = spark.createDataFrame([("a.csv", i, text, "Beef Chuck") for i, text in enumerate(texts)],
                                 "source_filename string, row_number long, product_description string, context string")
    replies = spark.createDataFrame(
        [(i, "Beef Chuck", text, "m", '{"brand": "%s"}' % text) for i, text in enumerate(["Chuck Roll", "Flat Iron"])],
        "reply_id long, context string, description string, model string, response string").withColumns(
        {"requested_at": F.lit("2026-01-01").cast("timestamp"), "error": F.lit(None).cast("string")})
    found = extraction._attach_replies(rows, replies, "m", None, piece_rows=10)
    assert "_piece" in _plan(found) and not {"_piece", "_r_piece", "_pieces"} & set(found.columns)
    got = sorted((r.row_number, r.product_description, r.brand) for r in found.collect())
    assert got == [(i, text, text if text != "Ribeye" else None) for i, text in enumerate(texts)]


def test_rows_are_not_sorted_to_find_their_replies(spark, sf001):
    from catalog_enrich.plans import jobs

    small = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (jobs.extract_dynamic, jobs.extract_hybrid):
            plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
            assert "ShuffledHashJoin" in plan
            assert "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)


def test_low_confidence_samples_do_not_sort_the_run_rows_by_description(spark, sf001):
    from catalog_enrich.plans import jobs

    small = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.low_confidence_samples(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)
    assert "ShuffledHashJoin" in plan
    assert not re.search(r"Sort \[context#\d+ ASC NULLS FIRST, product_description#", plan)


def test_frequent_descriptions_are_counted_once_for_rows_and_replies(spark):
    # Made up for the test: a frequent and a rare description, rows without one, and replies to both.
    texts = ["Chuck Roll"] * 30 + [None] * 30 + ["Flat Iron"]
    rows = spark.createDataFrame([("a.csv", i, text, "Beef Chuck") for i, text in enumerate(texts)],
                                 "source_filename string, row_number long, product_description string, context string")
    replies = spark.createDataFrame(
        [(i, "Beef Chuck", text, "m", '{"brand": "b"}') for i, text in enumerate(["Chuck Roll", "Flat Iron", None])],
        "reply_id long, context string, description string, model string, response string").withColumns(
        {"requested_at": F.lit("2026-01-01").cast("timestamp"), "error": F.lit(None).cast("string")})
    found = extraction._attach_replies(rows, replies, "m", None, piece_rows=10)
    found = found.select("row_number", "brand")
    assert sorted(map(tuple, found.collect())) == [(i, text and "b") for i, text in enumerate(texts)]
    assert re.search(r"ReusedExchange .*_frequent", _plan(found))
