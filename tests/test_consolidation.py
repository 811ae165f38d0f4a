"""Product catalog, matching by wording and learnt categories, against plain Python over the odd tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from catalog_enrich.plans import jobs


def test_product_catalog(spark, odd):
    found = defaultdict(list)
    for r in jobs.clean_inventory(spark, odd).collect():
        if r.product_code:
            found[r.product_code].append(r)

    def most_frequent(values):
        counts = Counter(v for v in values if v)
        return min(counts, key=lambda v: (-counts[v], v), default=None)

    want = {}
    for code, rows in found.items():
        texts = [r.product_description for r in rows]
        want[code] = (most_frequent(texts), most_frequent(r.category_description for r in rows),
                      len({t for t in texts if t}), len({r.source_filename for r in rows} - {None}), len(rows),
                      max((r.staged_at for r in rows if r.staged_at), default=None))
    got = jobs.product_catalog(spark, odd).collect()
    assert {r.product_code: (r.product_description, r.category_description, r.descriptions, r.files, r.rows,
                             r.last_staged_at) for r in got} == want
    assert len(got) == len(want) > 0
    assert all(r.primal for r in got) and any(r.subprimal for r in got)
    assert all(r.subprimal is None for r in got if r.primal == "Generic")


def test_match_export_to_inventory(spark, odd):
    def words(text):
        return frozenset(w.lower() for w in re.findall(r"[^\W_]+", text))

    master = {r.product_description for r in jobs.merge_descriptions(spark, odd).collect()} - {None}
    supplier = defaultdict(list)
    for r in jobs.trim_strings(spark, odd).select("product_description", "product_code").collect():
        supplier[r.product_description].append(r.product_code)
    supplier.pop(None, None)
    sets = {text: words(text) for text in supplier}
    want = set()
    for text in master:
        own = words(text)
        similar = {t: len(own & s) / len(own | s) for t, s in sets.items() if 5 * len(own & s) >= 3 * len(own | s) > 0}
        best = [t for t in similar if similar[t] == max(similar.values())]
        want |= {(text, t, similar[t], len(supplier[t]), len(set(supplier[t]) - {None})) for t in best}
        if not best:
            want.add((text, None, None, 0, 0))
    got = jobs.match_export_to_inventory(spark, odd).collect()
    assert {tuple(r) for r in got} == want
    assert len(got) == len(want)


def test_similar_word_sets_are_paired_once_without_sorting_out_repeats(spark):
    from itertools import combinations

    from catalog_enrich.operators.consolidation import similar_word_sets

    # Made up for the test: all sets of up to four of six words, some given twice, and no set at all.
    sets = [sorted(s) for n in range(5) for s in combinations(["beef", "chuck", "roll", "choice", "rib", "lamb"], n)]
    frame = spark.createDataFrame([(s,) for s in [*sets, *sets[:9], None]], "words array<string>")
    for percent in (50, 60, 100):
        pairs = similar_word_sets(frame, frame, percent)
        want = sorted((a, b, len({*a} & {*b}) / len({*a, *b})) for a in sets for b in sets
                      if 100 * len({*a} & {*b}) >= percent * len({*a, *b}) > 0)
        assert sorted(map(tuple, pairs.collect())) == want
        assert "keys=[a#" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_predicted_categories(spark, odd):
    rows = jobs.predict_missing_categories(spark, odd).collect()
    held_out = [r for r in rows if r.held_out]
    assert sum(r.predicted == r.label for r in held_out) >= 0.75 * len(held_out) > 0
    by_text = defaultdict(set)
    for r in rows:
        assert r.predicted and (r.held_out or r.label is None)
        by_text[r.product_description].add(r.predicted)
    assert all(len(p) == 1 for p in by_text.values())
    inventory = spark.read.parquet(f"{odd}/inventory.parquet").select("row_number", "category_description").collect()
    assert len(rows) == sum(not (r.category_description or "").strip() or r.row_number is not None and r.row_number % 5 == 0
                            for r in inventory)


def test_nothing_to_learn_from(spark, odd):
    from catalog_enrich.operators.category_model import predict_missing_categories

    inventory = spark.read.parquet(f"{odd}/inventory.parquet").filter("category_description is null")
    got = predict_missing_categories(inventory)
    assert got.count() == inventory.count() == got.filter("predicted is null").count()
