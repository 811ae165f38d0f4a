"""Whole job results against plain-Python versions and against the single jobs they combine."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import brute
from brute import rows
from catalog_enrich.functions.replies import REPLY_FIELDS
from catalog_enrich.operators import quality
from catalog_enrich.operators.extraction import HYBRID_MODEL
from catalog_enrich.plans import jobs
from catalog_enrich.sources.tables import read_table


def chuck_descriptions(spark, base):
    found = [(brute.categorize(r["category_description"], r["product_description"]), r["product_description"])
             for r in rows(read_table(spark, base, "inventory"))]
    return [text for category, text in found if "beef chuck" in category.lower()]


def test_cuts_and_grades_of_chuck(spark, odd):
    tax = rows(read_table(spark, odd, "taxonomy_rows"))
    cuts, grades = brute.cut_taxonomy(tax)[0]["Chuck"], brute.grade_term_map(brute.grade_taxonomy(tax))
    groups = defaultdict(list)
    for text in chuck_descriptions(spark, odd):
        cut, grade, confidence, review = brute.score(
            brute.subprimal(text, cuts), brute.grade(text), *brute.size(text), [c[0] for c in cuts], grades)
        groups[cut, grade].append((confidence, review))
    found = {(r["subprimal"], r["grade"]): r for r in rows(jobs.chuck_cut_grade_summary(spark, odd))}
    assert found.keys() == groups.keys() and len(found) > 3
    for key, scored in groups.items():
        assert found[key]["rows"] == len(scored)
        assert found[key]["mean_confidence"] == pytest.approx(sum(c for c, _ in scored) / len(scored))
        assert found[key]["review_rows"] == sum(review for _, review in scored)
        assert found[key]["flagged_rows"] == sum(review or c < 0.5 for c, review in scored)


def test_staged_rows_come_back_unchanged(spark, odd):
    given, staged = spark.read.parquet(f"{odd}/inventory.parquet"), jobs.parquet_stage(spark, odd)
    assert dict(staged.dtypes).items() <= dict(given.dtypes).items()
    given = given.select(staged.columns)
    assert given.count() == staged.count() > 0
    assert given.exceptAll(staged).isEmpty() and staged.exceptAll(given).isEmpty()


def test_quality_report_holds_the_findings_of_each_check(spark, odd):
    inventory = read_table(spark, odd, "inventory")
    expected = Counter()
    expected.update(("schema", r["column_name"], None, None, r["finding"]) for r in rows(quality.schema_check(inventory)))
    as_text = F.col("value").cast("string").alias("value")
    for check, name, found in (
            ("outlier", "column_name", quality.zscore_outliers(inventory, ["on_hand", "unit_cost"])),
            ("rare", "column_name", quality.rare_values(inventory, ["category_description", "location"])),
            ("rule", "rule", quality.rule_violations(inventory, with_values=True))):
        part = Counter((check, r[name], r["source_filename"], r["row_number"], r["value"])
                       for r in rows(found.select(name, *quality.LINEAGE, as_text)))
        assert part
        expected += part
    columns = ["check", "subject", *quality.LINEAGE, "detail"]
    assert Counter(tuple(r[c] for c in columns) for r in rows(jobs.data_quality_report(spark, odd))) == expected


def test_quality_report_of_an_empty_table(spark, odd):
    report = rows(quality.data_quality_report(read_table(spark, odd, "inventory").limit(0)))
    assert {(r["check"], r["subject"], r["detail"]) for r in report} == {
        ("schema", c, "missing" if c == "supplier_id" else "ok") for c, _ in quality.EXPECTED_TYPES}


def test_prompts_state_the_vocabulary_and_differ_only_in_the_description(spark, odd):
    tax = rows(read_table(spark, odd, "taxonomy_rows"))
    stated = ["Beef Chuck", *REPLY_FIELDS, *(c[0] for c in brute.cut_taxonomy(tax)[0]["Chuck"]),
              *(g[0] for g in brute.grade_taxonomy(tax))]
    found = {r["description"]: r["prompt"] for r in rows(jobs.build_prompts(spark, odd))}
    assert found.keys() == {r["product_description"] for r in rows(read_table(spark, odd, "inventory"))
                            if r["product_description"] is not None
                            and "beef chuck" in (r["category_description"] or "").lower()}
    longest = max(found, key=len)
    before, after = found[longest].split(longest)
    assert all(term in before + after for term in stated)
    assert all(prompt == before + text + after for text, prompt in found.items())


def test_agreement_of_replies_and_rules(spark, odd):
    tax = rows(read_table(spark, odd, "taxonomy_rows"))
    cuts, primals = brute.cut_taxonomy(tax)
    grades = brute.grade_term_map(brute.grade_taxonomy(tax))
    compared, agree = Counter(), Counter()
    for (context, text), reply in brute.choose_replies(rows(read_table(spark, odd, "model_replies")), HYBRID_MODEL).items():
        status, said, _ = brute.parse(reply["response"])
        if status != "ok":
            continue
        known = cuts.get(brute.route(context, primals), [])
        size, unit = brute.size(text)
        for attribute, a, b in (
                ("subprimal", said["subprimal"], brute.subprimal(text, known)), ("grade", said["grade"], brute.grade(text)),
                ("size", said["size"], size), ("size_uom", said["size_uom"], unit)):
            if a is not None and b is not None:
                to_name = grades if attribute == "grade" else {}  # Only a cut's own name is canonical.
                a, b = (v if isinstance(v, float) else to_name.get(v.lower(), v.lower()) for v in (a, b))
                compared[context, attribute] += 1
                agree[context, attribute] += a == b
    found = {(r["context"], r["attribute"]): r for r in rows(jobs.reply_rule_agreement(spark, odd))}
    assert {k: (r["compared"], r["agree"]) for k, r in found.items()} == {k: (n, agree[k]) for k, n in compared.items()}
    assert all(r["agree_rate"] == pytest.approx(agree[k] / compared[k]) for k, r in found.items())
