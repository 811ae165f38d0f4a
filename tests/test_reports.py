"""Reports, cleaning and quality checks against plain-Python computations on the odd tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import brute
from brute import rows
from catalog_enrich.plans import jobs
from catalog_enrich.sources.tables import read_table


def _inv(spark, base):
    return rows(read_table(spark, base, "inventory"))


def test_category_counts_and_exact_match(spark, odd):
    inv = _inv(spark, odd)
    counts = Counter(r["category_description"] for r in inv if r["category_description"] is not None)
    assert {r["category_description"]: r["rows"] for r in rows(jobs.category_counts(spark, odd))} == counts
    dcount = Counter(r["product_description"] for r in inv)
    got = Counter((r["source_filename"], r["row_number"], r["exact_match"])
                  for r in rows(jobs.exact_match_flag(spark, odd)))
    exp = Counter((r["source_filename"], r["row_number"],
                   r["product_description"] is not None and dcount[r["product_description"]] > 1) for r in inv)
    assert got == exp


def test_dedupe_keeps_lowest_row_key(spark, odd):
    inv = _inv(spark, odd)
    best = {}
    for r in inv:
        k = (r["product_code"], r["product_description"], r["category_description"])
        lk = (r["source_filename"], r["row_number"])
        best[k] = min(best.get(k, lk), lk)
    got = {(r["product_code"], r["product_description"], r["category_description"]):
           (r["source_filename"], r["row_number"]) for r in rows(jobs.dedupe_records(spark, odd))}
    assert got == best


def test_first_n_per_category(spark, odd):
    inv = _inv(spark, odd)
    per = defaultdict(list)
    for r in inv:
        if r["category_description"] is not None:
            per[r["category_description"]].append(r)
    got = rows(jobs.first_n_per_category(spark, odd))
    assert Counter(r["category_description"] for r in got) == {c: min(10, len(v)) for c, v in per.items()}
    for r in got:
        ordered = sorted(per[r["category_description"]], key=lambda x: (x["source_filename"], x["row_number"]))
        assert (r["source_filename"], r["row_number"]) == (
            ordered[r["rank"] - 1]["source_filename"], ordered[r["rank"] - 1]["row_number"])


def test_zscore_and_rare_values(spark, odd):
    inv = _inv(spark, odd)
    exp = Counter()
    for col in ["on_hand", "unit_cost"]:
        vals = [r[col] for r in inv if r[col] is not None and not math.isnan(r[col])]
        n = len(vals)
        mean = sum(vals) / n
        sd = math.sqrt(sum((v - mean) ** 2 for v in vals) / (n - 1))
        for r in inv:
            v = r[col]
            if v is not None and not math.isnan(v) and sd > 0 and abs(v - mean) / sd > 3.0:
                exp[(r["source_filename"], r["row_number"], col)] += 1
    got = Counter((r["source_filename"], r["row_number"], r["column_name"])
                  for r in rows(jobs.zscore_outliers(spark, odd)))
    assert got == exp
    exp = Counter()
    for col in ["category_description", "location"]:
        vals = Counter(r[col] for r in inv if r[col] is not None)
        total = sum(vals.values())
        for r in inv:
            if r[col] is not None and vals[r[col]] < 0.01 * total:
                exp[(r["source_filename"], r["row_number"], col, r[col])] += 1
    got = Counter((r["source_filename"], r["row_number"], r["column_name"], r["value"])
                  for r in rows(jobs.rare_values(spark, odd)))
    assert got == exp


def test_rule_violations_and_schema(spark, odd):
    import re
    inv = _inv(spark, odd)
    exp = Counter()
    for r in inv:
        d, c, oh, uc = r["product_description"], r["product_code"], r["on_hand"], r["unit_cost"]
        if d is None or d.strip() == "":
            exp[("description_present", r["source_filename"], r["row_number"])] += 1
        if c is None or not re.fullmatch(r"[0-9]{8}", c):
            exp[("code_digits", r["source_filename"], r["row_number"])] += 1
        if oh is None or math.isnan(oh) or not oh >= 0:
            exp[("on_hand_nonneg", r["source_filename"], r["row_number"])] += 1
        if uc is None or math.isnan(uc) or not uc > 0:
            exp[("cost_positive", r["source_filename"], r["row_number"])] += 1
    got = Counter((r["rule"], r["source_filename"], r["row_number"]) for r in rows(jobs.rule_violations(spark, odd)))
    assert got == exp
    schema = {r["column_name"]: (r["finding"], r["offending"]) for r in rows(jobs.schema_check(spark, odd))}
    bad_codes = sum(1 for r in inv if r["product_code"] is not None
                    and not re.fullmatch(r"-?[0-9]+", r["product_code"]))
    assert schema["product_code"] == ("mismatch" if bad_codes else "ok", bad_codes)
    assert schema["supplier_id"] == ("missing", None)
    assert schema["on_hand"] == ("ok", 0)


def test_cleaning_jobs(spark, odd):
    inv = _inv(spark, odd)
    trimmed = Counter(tuple(sorted({k: (v.strip() if isinstance(v, str) else v) for k, v in r.items()
                                    if not (isinstance(v, float) and math.isnan(v))}.items()))
                      for r in inv)
    got = Counter(tuple(sorted({k: v for k, v in r.items() if not (isinstance(v, float) and math.isnan(v))}.items()))
                  for r in rows(jobs.trim_strings(spark, odd)))
    assert got == trimmed
    exact = sum(1 for r in inv if r["category_description"] is not None
                and r["category_description"].lower() == "beef chuck")
    contains = sum(1 for r in inv if r["category_description"] is not None
                   and "beef chuck" in r["category_description"].lower())
    assert jobs.filter_category_exact(spark, odd).count() == exact
    assert jobs.filter_category_contains(spark, odd).count() == contains
    union = Counter(r["requested"] for r in rows(jobs.union_categories(spark, odd)))
    for name in ["Beef Chuck", "Chuck", "Beef Loin"]:
        assert union[name] == sum(1 for r in inv if r["category_description"] is not None
                                  and name.lower() in r["category_description"].lower())
    (cost,) = rows(jobs.estimate_cost(spark, odd))
    assert cost["rows"] == contains and cost["tokens"] == contains * 100


def test_product_export(spark, odd):
    exp_rows = rows(read_table(spark, odd, "product_export"))
    got = Counter((r["itemnumber"], r["product_description"]) for r in rows(jobs.merge_descriptions(spark, odd)))
    exp = Counter()
    for r in exp_rows:
        parts = []
        if r["productdescription"] is not None:
            parts.append(r["productdescription"])
        if r["productdescription2"] is not None and r["productdescription2"].strip() != "":
            parts.append(r["productdescription2"])
        exp[(r["itemnumber"], " ".join(parts).strip() if parts else None)] += 1
    assert got == exp
    t = rows(jobs.transform_product_export(spark, odd))
    assert all(r["product_code"] == r["itemnumber"] for r in t)


def test_request_keys(spark, odd):
    for r in rows(jobs.request_keys(spark, odd)):
        assert r["request_key"] == brute.request_key(r["category_description"], r["product_description"])


def test_estimates(spark, odd):
    inv = _inv(spark, odd)
    per = defaultdict(set)
    for r in inv:
        if r["category_description"] is not None and r["product_description"] is not None:
            per[r["category_description"]].add(r["product_description"])
    for r in rows(jobs.estimate_model_calls(spark, odd)):
        true = len(per[r["category_description"]])
        assert abs(r["est_requests"] - true) <= 0.05 * true
    n = len(inv)
    counts = Counter(r["product_description"] for r in inv if r["product_description"] is not None)
    got = {r["product_description"]: r["est_count"] for r in rows(jobs.approx_top_descriptions(spark, odd))}
    assert got == {d: float(c) for d, c in counts.items() if c >= 0.01 * n}
