"""Inputs that are long, repeated, malformed or empty.  All rows here are made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from catalog_enrich.functions.replies import parse_responses
from catalog_enrich.inference.model_calls import usable_reply_check
from catalog_enrich.operators.quality import default_rules, rule_violations
from catalog_enrich.operators.reports import size_text
from catalog_enrich.operators.rules import brand_rule_expr
from catalog_enrich.operators.taxonomy import Vocabulary
from catalog_enrich.plans import jobs
from catalog_enrich.plans.run import run_category_extraction
from catalog_enrich.session import new_run_dir
from catalog_enrich.sinks import writers
from catalog_enrich.sources import feeds


def _feed(spark, lines):
    files = spark.createDataFrame([(1, "landing/a.csv", "a.csv", "csv")],
                                  "file_id long, path string, file_name string, extension string")
    rows = spark.createDataFrame([(1, i, bytearray(t.encode())) for i, t in enumerate(lines, 1)],
                                 "file_id long, line_no long, line_bytes binary")
    sheets = spark.createDataFrame([], "file_id long, sheet_name string, sheet_ord int, row_index int, cells array<string>")
    return files, rows, sheets


def test_very_long_quoted_field(spark):
    text = 'x""y,' * 40_000
    staged = feeds.staged_rows(*_feed(spark, ["sku,description", f'1,"{text}"'])).first()
    assert staged.product_description == text.replace('""', '"')


def test_many_words_after_brand_keyword(spark):
    from catalog_enrich.operators.rules import BRAND_KEYWORDS
    text = BRAND_KEYWORDS[0] + " word" * 50_000
    assert spark.createDataFrame([(text,)], "d string").select(brand_rule_expr(F.col("d"))).first()[0] == text


def test_repeated_headers_and_missing_value_texts(spark):
    row = feeds.staged_rows(*_feed(spark, ["sku,Qty,Qty,description", "1,5,7,N/A"])).first()
    assert row.extras == {"Qty": "5", "Qty.1": "7"}
    assert row.product_description is None


def test_large_vocabulary_loads(spark):
    rows = spark.range(3).select(F.lit("Beef Chuck").alias("sheet"), F.lit(0).alias("sheet_ord"),
                                 F.col("id").cast("int").alias("row"), F.concat(F.lit("cut "), "id").alias("name"),
                                 F.array_join(F.transform(F.sequence(F.lit(1), F.lit(9000)), lambda i: F.concat(
                                     F.lit("t"), i.cast("string"))), ",").alias("synonyms"))
    assert len(Vocabulary.from_taxonomy(rows).cut_names("Chuck")) == 3


@pytest.mark.parametrize("reply, status, brand, size", [
    ('{"brand": 5, "size": 4}', "ok", None, 4.0),
    ('{"brand": true, "size": "8d"}', "ok", None, None),
    ('{"brand": "A", "size": "NaN"}', "ok", "A", None),
    ('{"brand": "A", "size": " 2.5 "}', "ok", "A", 2.5),
    ('Either [{"brand": "A"}] or [{"brand": "B"}]', "invalid_json", None, None),
    ('[{"a": 1}]', "not_object", None, None),
    ('Sure:\n```json\n{"brand": "A"}\n```', "ok", "A", None),
])
def test_reply_types_and_retry_check(spark, reply, status, brand, size):
    row = parse_responses(spark.createDataFrame([(1, reply)], "reply_id long, response string")).first()
    assert (row.status, row.brand, row.size) == (status, brand, size)
    assert usable_reply_check(reply) == (status in ("ok", "empty"))


def test_rule_that_fails_on_a_value_is_reported(spark):
    df = spark.createDataFrame([("f", 0, "12345678\n", "d", 1.0, 1.0)], "source_filename string, row_number long, "
                               "product_code string, product_description string, on_hand double, unit_cost double")
    rules = default_rules() | {"even": lambda d: d["product_description"].cast("int") % 2 == 0}
    assert {r.rule for r in rule_violations(df, rules).collect()} == {"even_error", "code_digits"}


def test_size_text_has_no_exponent(spark):
    sizes = spark.createDataFrame([(12345678.0,), (5e-4,), (10.0,), (2.5,), (100.0,), (None,)], "s double")
    assert [r[0] for r in sizes.select(size_text(F.col("s"))).collect()] == ["12345678", "0.0005", "10", "2.5", "100", None]


def test_review_csv_keeps_every_value_and_old_sets_go(spark, odd):
    out = new_run_dir(spark, "review-test")
    rows = jobs._run_rows(spark, odd)
    writers.write_review_csv(rows, out)
    back = writers.read_review_csv(spark, out).select(*writers.OUTPUT_COLUMNS)
    assert back.exceptAll(rows.select(*writers.OUTPUT_COLUMNS)).count() == 0
    assert back.count() == rows.count()
    clean = rows.filter("status = 'clean'")
    written = writers.write_review_csv(clean, out).collect()
    assert [(r.status, r.rows) for r in written] == [("clean", clean.count())]
    assert not writers.list_files(spark, f"{out}/category_slug=beef_chuck/status=flagged")


def test_run_over_a_category_without_rows(spark, odd):
    tables = [spark.read.parquet(f"{odd}/{t}.parquet") for t in ("inventory", "model_replies", "taxonomy_rows")]
    result = run_category_extraction(*tables, out_dir=new_run_dir(spark, "empty-run"), categories=["No Such Category"])
    log = json.loads(result.log.toJSON().first())
    assert (log["total_rows"], log["flagged_rows"], log["exit_code"]) == (0, 0, 0)
    assert result.rows.count() == 0
