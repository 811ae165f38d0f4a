"""Text rules: hand-worked edge cases and agreement with the plain-Python rules on whole tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import brute
from brute import rows
from catalog_enrich.operators import rules
from catalog_enrich.operators.taxonomy import Vocabulary
from catalog_enrich.plans import jobs
from catalog_enrich.sources.tables import read_table

EDGE = [
    # description, grade, size, unit, brand, bone_in
    ("Flat Iron Prime 8oz", "Prime", 8.0, "oz", None, False),
    ("Chuck Roll 10# Choice", "Choice", 10.0, "#", None, False),
    ("Clod Heart (Ch)", None, None, None, None, False),
    ("Bone-In Arm Roast 2/5kg", None, 5.0, "kg", None, True),
    ("Top Blade Creekstone Angus 8oz", "Creekstone Angus", 8.0, "oz", "Angus 8oz", False),
    ("Stew Wagyu", "Wagyu", None, None, "Wagyu", False),
    ("Stew 1.5 LB", None, 1.5, "lb", None, False),
    ("Stew 0oz", None, 0.0, "oz", None, False),
    ("Stew 5 lbs", None, None, None, None, False),
    ("Certified Angus Chuck", "Angus", None, None, "Certified Angus Chuck", False),
    ("Angus 1/4 Trim", "Angus", None, None, "Angus 1", False),
    ("BONEIN chuck", None, None, None, None, True),
    ("Bone-Inch chuck", None, None, None, None, False),
    ("B/In chuck", None, None, None, None, False),
    (None, None, None, None, None, False),
]


def test_rule_edge_cases(spark):
    df = spark.createDataFrame([(e[0],) for e in EDGE], "d string")
    d = F.col("d")
    size, uom = rules.size_rule_exprs(d)
    got = df.select(rules.grade_rule_expr(d).alias("g"), size.alias("s"), uom.alias("u"),
                    rules.brand_rule_expr(d).alias("b"), rules.bone_in_expr(d).alias("bi")).collect()
    for exp, row in zip(EDGE, got):
        assert (row.g, row.s, row.u, row.b, row.bi) == exp[1:], exp[0]


def test_categorize_priority(spark):
    df = spark.createDataFrame([("Beef Loin Strip", None), ("Tenderloin", None), (None, None),
                                ("Spareribs", None), ("Spare   Ribs", None), ("x", "  ")],
                               "product_description string, category_description string")
    last = [r.category_description for r in rules.categorize(df).collect()]
    first = [r.category_description for r in rules.categorize(df, "first").collect()]
    assert last == ["Lamb", "Pork", "Uncategorized", "Pork", "Pork", "  "]
    assert first[0] == "Beef Loin"


def _multiset(records):
    from collections import Counter
    return Counter(tuple(sorted(r.items())) for r in records)


EXPECTED = {
    "categorize": lambda r: {"category_description": brute.categorize(r["category_description"],
                                                                      r["product_description"])},
    "extract_grade": lambda r: {"grade": brute.grade(r["product_description"])},
    "extract_size": lambda r: dict(zip(["size", "size_uom"], brute.size(r["product_description"]))),
    "extract_bone_in": lambda r: {"bone_in": brute.bone_in(r["product_description"])},
    "extract_brand": lambda r: {"brand": brute.brand(r["product_description"])},
}


@pytest.mark.parametrize("job", sorted(EXPECTED))
def test_rules_match_plain_python(spark, odd, job):
    out = rows(getattr(jobs, job)(spark, odd))
    inv = rows(read_table(spark, odd, "inventory").select(
        "source_filename", "row_number", "product_description", "category_description"))
    expected = []
    for r in inv:
        e = {"source_filename": r["source_filename"], "row_number": r["row_number"],
             "product_description": r["product_description"]}
        if job != "categorize":
            e.update(EXPECTED[job](r))
        else:
            e["category_description"] = EXPECTED[job](r)["category_description"]
        expected.append(e)
    assert out and _multiset(out) == _multiset(expected)


def test_subprimal_matches_plain_python(spark, odd):
    tax = [r.asDict() for r in read_table(spark, odd, "taxonomy_rows").collect()]
    cuts, _ = brute.cut_taxonomy(tax)
    got = rows(jobs.extract_subprimal(spark, odd))
    bad = [r for r in got if r["subprimal"] != brute.subprimal(r["product_description"], cuts["Chuck"])]
    assert not bad, bad[:3]


def test_route_and_infer_match_plain_python(spark, odd):
    tax = [r.asDict() for r in read_table(spark, odd, "taxonomy_rows").collect()]
    _, primals = brute.cut_taxonomy(tax)
    for r in rows(jobs.route_category(spark, odd)):
        assert r["primal"] == brute.route(r["category_description"], primals), r
    for r in rows(jobs.infer_primal(spark, odd)):
        low = r["product_description"].lower()
        exp = next((p for p in primals if p.lower() in low), "Generic")
        assert r["primal"] == exp, r


def test_taxonomy_first_position_last_synonyms(spark, odd):
    tax = [r.asDict() for r in read_table(spark, odd, "taxonomy_rows").collect()]
    cuts, primals = brute.cut_taxonomy(tax)
    got = {(r["primal"], r["cut"]): (r["cut_ord"], r["synonyms"]) for r in rows(jobs.cut_taxonomy(spark, odd))}
    exp = {(p, n): (o, s) for p, lst in cuts.items() for n, o, s in lst}
    assert got == exp
    vocab = Vocabulary.from_taxonomy(read_table(spark, odd, "taxonomy_rows"))
    assert vocab.primals == primals
    grades = {r["grade"]: (r["grade_ord"], r["synonyms"]) for r in rows(jobs.grade_taxonomy(spark, odd))}
    assert grades == {n: (o, s) for n, o, s in brute.grade_taxonomy(tax)}
