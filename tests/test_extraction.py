"""Hybrid and dynamic extraction against plain-Python versions; run-level properties."""

from __future__ import annotations

from collections import Counter

import brute
from brute import rows
from catalog_enrich.plans import jobs
from catalog_enrich.sources.tables import read_table


def _tables(spark, base):
    return (rows(read_table(spark, base, "inventory")), rows(read_table(spark, base, "model_replies")),
            rows(read_table(spark, base, "taxonomy_rows")))


def _ms(records):
    return Counter(tuple(sorted(r.items())) for r in records)


def test_extract_hybrid_matches_plain_python(spark, odd):
    inv, log, tax = _tables(spark, odd)
    expected = brute.hybrid(inv, log, tax)
    got = rows(jobs.extract_hybrid(spark, odd))
    assert len(got) == len(inv)
    assert _ms(got) == _ms(expected)


def test_quality_split_counts(spark, odd):
    got = rows(jobs.quality_split(spark, odd))
    flagged = [r for r in got if r["status"] == "flagged"]
    assert all(r["needs_review"] or r["confidence"] < 0.5 for r in flagged)
    assert len(got) == len(rows(read_table(spark, odd, "inventory")))


def test_extract_dynamic_matches_plain_python(spark, odd):
    inv, log, tax = _tables(spark, odd)
    cuts, primals = brute.cut_taxonomy(tax)
    chosen = brute.choose_replies(log, "large-chat-2")
    expected = []
    for r in inv:
        d = r["product_description"]
        if d is None:
            continue
        primal = brute.route(r["category_description"], primals) or next(
            (p for p in primals if p.lower() in d.lower()), "Generic")
        rep = chosen.get((primal, d))
        status, fields, raw = brute.parse(rep["response"]) if rep else (None, {}, {})
        ok = status in ("ok", "empty")
        if ok:
            gr, sz, uom = brute.backfill(d, raw)
        e = {"description": d, "category": r["category_description"], "primal": primal,
             "species": fields.get("species") if ok else None,
             "subprimal": fields.get("subprimal") if ok else None,
             "grade": gr if ok else None, "size": sz if ok else None, "size_uom": uom if ok else None,
             "brand": fields.get("brand") if ok else None, "success": ok}
        expected.append(e)
    got = rows(jobs.extract_dynamic(spark, odd))
    errors = {(r["success"], r["error"] is None) for r in got}
    assert errors <= {(True, True), (False, False)}
    for r in got:
        r.pop("error")
    assert _ms(got) == _ms(expected)


def test_backfill_matches_plain_python(spark, sf001):
    log = {r["reply_id"]: r for r in rows(read_table(spark, sf001, "model_replies"))}
    got = rows(jobs.backfill_attributes(spark, sf001))
    assert got
    for r in got:
        src = log[r["reply_id"]]
        _, _, raw = brute.parse(src["response"])
        assert (r["grade"], r["size"], r["size_uom"]) == brute.backfill(src["description"], raw), src


def test_score_confidence_matches_plain_python(spark, sf001):
    tax = rows(read_table(spark, sf001, "taxonomy_rows"))
    cuts, _ = brute.cut_taxonomy(tax)
    gmap = brute.grade_term_map(brute.grade_taxonomy(tax))
    names = [c[0] for c in cuts["Chuck"]]
    log = {r["reply_id"]: r for r in rows(read_table(spark, sf001, "model_replies"))}
    got = rows(jobs.score_confidence(spark, sf001))
    assert got
    for r in got:
        _, f, _ = brute.parse(log[r["reply_id"]]["response"])
        sub, gr, conf, review = brute.score(f["subprimal"], f["grade"], f["size"], f["size_uom"], names, gmap)
        assert (r["subprimal"], r["grade"], r["confidence"], r["needs_review"]) == (sub, gr, conf, review)


def test_extract_categories_rows(spark, odd):
    inv, _, tax = _tables(spark, odd)
    _, primals = brute.cut_taxonomy(tax)
    names = {("beef " + p).lower(): "Beef " + p for p in primals}
    expected = Counter()
    for r in inv:
        c = r["category_description"]
        if r["product_description"] is None or c is None:
            continue
        if c.strip().lower() in names:
            expected[names[c.strip().lower()]] += 1
    got = Counter(r["category"] for r in rows(jobs.extract_categories(spark, odd)))
    assert got == expected
    failed = [r for r in rows(jobs.extract_categories(spark, odd)) if r["species"] is None]
    assert all(r["confidence"] <= 1.0 for r in failed)
