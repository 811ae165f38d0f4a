"""Comparisons between supplier files, against plain Python over the odd tables."""

from __future__ import annotations

import math
from collections import defaultdict
from statistics import median

from pyspark.sql import functions as F

from catalog_enrich.operators.rules import category_expr
from catalog_enrich.plans import jobs


def test_category_drift(spark, odd):
    rows = spark.read.parquet(f"{odd}/inventory.parquet").select(
        "source_filename", "category_description", category_expr(F.col("product_description")).alias("found")).collect()
    want = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        count = want[r.source_filename]
        count[0] += 1
        if (r.category_description or "").strip() and r.found != "Uncategorized":
            count[1] += 1
            count[2] += r.found.lower() not in r.category_description.lower()
    got = {r.source_filename: [r.rows, r.compared, r.disagreeing, r.share]
           for r in jobs.supplier_category_drift(spark, odd).collect()}
    assert got == {k: [*v, v[2] / v[1] if v[1] else None] for k, v in want.items()}


def test_price_comparison(spark, odd):
    got = jobs.supplier_price_comparison(spark, odd).collect()
    vocab = jobs._vocab(spark, odd)
    inventory = jobs.clean_inventory(spark, odd)
    text = F.col("product_description")
    from catalog_enrich.operators import rules
    size, unit = rules.size_rule_exprs(text)
    rows = inventory.select("source_filename", "unit_cost", vocab.subprimal_rule_expr(
        text, vocab.route_expr(F.col("category_description"))).alias("cut"), rules.grade_rule_expr(text).alias("grade"),
        size.alias("size"), unit.alias("unit")).collect()
    costs = defaultdict(lambda: defaultdict(list))
    for r in rows:
        if r.unit_cost and 0 < r.unit_cost < math.inf and None not in (r.cut, r.grade, r.size, r.unit):
            costs[r.cut, r.grade, r.size, r.unit][r.source_filename].append(r.unit_cost)
    want = {(*pack, file): (len(c), median(c), len(files), median(c) / min(map(median, files.values())) - 1)
            for pack, files in costs.items() for file, c in files.items()}
    assert len(got) == len(want) > 0
    for r in got:
        key = (r.subprimal, r.grade, r.size, r.size_uom, r.source_filename)
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for a, b in
                   zip((r.offers, r.median_cost, r.files, r.premium), want[key], strict=True))
