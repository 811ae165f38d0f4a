"""More jobs against plain-Python versions on the small tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import brute
from brute import rows
from catalog_enrich.plans import jobs
from catalog_enrich.sources.tables import read_table

ALIASES = {
    "product_code": ["product_code", "product code", "item_code", "item code", "code", "sku"],
    "product_description": ["product_description", "product description", "product description 1",
                            "description", "product_name", "item_name"],
    "category_description": ["category_description", "category", "product category", "department",
                             "dept", "group"],
}


def _target(h):
    if h is None:
        return None
    key = h.strip().lower()
    for t, al in ALIASES.items():
        if key in al:
            return t
    return h


def _headers(spark, base):
    files = {r["file_id"]: r for r in rows(read_table(spark, base, "feed_files"))}
    first = {}
    for r in rows(read_table(spark, base, "feed_lines")):
        if r["line_no"] == 1 and files[r["file_id"]]["extension"] in ("csv", "tsv"):
            first[r["file_id"]] = bytes(r["line_bytes"])
    out = {}
    for fid, b in first.items():
        try:
            text = b.decode("utf-8")
        except UnicodeDecodeError:
            text = b.decode("latin-1")
        sep = "," if files[fid]["extension"] == "csv" else "\t"
        out[fid] = brute.split_line(text, sep) if text else [""]
    for r in rows(read_table(spark, base, "sheet_rows")):
        if files[r["file_id"]]["extension"] == "xlsx" and r["sheet_ord"] == 0 and r["row_index"] == 0:
            out[r["file_id"]] = list(r["cells"])
    return files, out


def test_normalize_and_ensure_columns(spark, sf001):
    files, headers = _headers(spark, sf001)
    got = {(r["file_id"], r["position"]): (r["header"], r["column_name"])
           for r in rows(jobs.normalize_columns(spark, sf001))}
    exp = {}
    for fid, hs in headers.items():
        for i, h in enumerate(hs):
            exp[(fid, i)] = (h, _target(h) if h is not None else f"Unnamed: {i}")
    assert got == exp
    missing = {(r["file_id"], r["column_name"]) for r in rows(jobs.ensure_columns(spark, sf001))}
    exp_missing = {(fid, t) for fid, hs in headers.items() for t in ALIASES
                   if t not in {_target(h) for h in hs}}
    assert missing == exp_missing


def test_scan_xlsx(spark, sf001):
    files = {r["file_id"]: r for r in rows(read_table(spark, sf001, "feed_files"))}
    sheets = [r for r in rows(read_table(spark, sf001, "sheet_rows"))
              if files[r["file_id"]]["extension"] == "xlsx" and r["sheet_ord"] == 0]
    header = {r["file_id"]: [c if c is not None else f"Unnamed: {k}" for k, c in enumerate(r["cells"])]
              for r in sheets if r["row_index"] == 0}
    exp = set()
    for r in sheets:
        if r["row_index"] == 0 or r["file_id"] not in header:
            continue
        for k, col in enumerate(header[r["file_id"]]):
            val = r["cells"][k] if k < len(r["cells"]) else None
            exp.add((r["file_id"], r["row_index"] - 1, col, val))
    got = {(r["file_id"], r["row_number"], r["column"], r["value"]) for r in rows(jobs.scan_xlsx(spark, sf001))}
    assert got == exp


def test_canonical_mappings(spark, odd):
    tax = rows(read_table(spark, odd, "taxonomy_rows"))
    cuts, _ = brute.cut_taxonomy(tax)
    names = {c[0].lower(): c[0].lower() for c in cuts["Chuck"]}
    gmap = brute.grade_term_map(brute.grade_taxonomy(tax))
    log = rows(read_table(spark, odd, "model_replies"))
    subs, grades = set(), set()
    for r in log:
        status, f, _ = brute.parse(r["response"])
        if status == "ok":
            if f["subprimal"] is not None:
                subs.add(f["subprimal"])
            if f["grade"] is not None:
                grades.add(f["grade"])
    got = {r["subprimal"]: (r["canonical"], r["valid"]) for r in rows(jobs.canonical_subprimal(spark, odd))}
    assert got == {s: (names.get(s.lower(), s), s.lower() in names) for s in subs}
    got = {r["grade"]: (r["canonical"], r["valid"]) for r in rows(jobs.canonical_grade(spark, odd))}
    assert got == {g: (gmap.get(g.lower(), g), g.lower() in gmap) for g in grades}


def test_supplier_summary_and_family_overlap(spark, odd):
    inv = rows(read_table(spark, odd, "inventory"))
    run = rows(jobs.run_category_extraction(spark, odd))
    per = defaultdict(list)
    for r in run:
        per[r["source_filename"]].append(r)
    got = {r["source_filename"]: r for r in rows(jobs.supplier_file_summary(spark, odd))}
    by_file = defaultdict(list)
    for r in inv:
        by_file[r["source_filename"]].append(r)
    assert set(got) == set(by_file)
    for name, rs in by_file.items():
        g = got[name]
        assert g["rows"] == len(rs)
        assert g["distinct_codes"] == len({r["product_code"] for r in rs if r["product_code"] is not None})
        assert g["null_categories"] == sum(1 for r in rs if r["category_description"] is None)
        assert g["flagged_rows"] == sum(1 for r in per[name] if r["status"] == "flagged")
        confs = [r["confidence"] for r in per[name] if r["confidence"] is not None]
        if confs:
            assert abs(g["mean_confidence"] - sum(confs) / len(confs)) < 1e-9
        else:
            assert g["mean_confidence"] is None
    fam = Counter()
    files = defaultdict(set)
    for r in run:
        size = r["size"]
        size_text = "" if size is None else (str(int(size)) if size == int(size) else repr(size))
        f = "".join(x or "" for x in [r["category_description"], r["subprimal"], r["grade"]]) + size_text
        fam[f] += 1
        files[f].add(r["source_filename"])
    got = {r["product_family"]: (r["files"], r["rows"]) for r in rows(jobs.family_supplier_overlap(spark, odd))}
    assert got == {f: (len(files[f]), n) for f, n in fam.items()}


def test_stock_valuation_matches_plain_python(spark, odd):
    import math
    inv = rows(read_table(spark, odd, "inventory"))
    log = rows(read_table(spark, odd, "model_replies"))
    tax = rows(read_table(spark, odd, "taxonomy_rows"))
    sel = [r for r in inv if r["category_description"] is not None
           and "beef chuck" in r["category_description"].lower()]
    scored = brute.hybrid(sel, log, tax)
    exp = {}
    for r, s in zip(sel, scored):
        size = s["size"]
        size_text = "" if size is None else (str(int(size)) if size == int(size) else repr(size))
        fam = "".join(x or "" for x in [r["category_description"], s["subprimal"], s["grade"]]) + size_text
        key = ("Beef Chuck", fam, r["source_filename"])
        e = exp.setdefault(key, [0, 0, 0.0, 0.0])
        e[0] += 1
        oh, uc = r["on_hand"], r["unit_cost"]
        if oh is not None and uc is not None and not math.isnan(oh) and not math.isnan(uc) and oh >= 0 and uc >= 0:
            e[1] += 1
            e[2] += oh
            e[3] += oh * uc
    got = {(r["category"], r["product_family"], r["source_filename"]): r
           for r in rows(jobs.stock_valuation_by_family(spark, odd))}
    assert set(got) == set(exp)
    for k, (n, v, oh, val) in exp.items():
        g = got[k]
        assert (g["rows"], g["valued_rows"]) == (n, v)
        assert abs(g["on_hand"] - oh) <= 1e-6 * max(1.0, abs(oh))
        assert abs(g["stock_value"] - val) <= 1e-6 * max(1.0, abs(val))
