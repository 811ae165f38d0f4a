"""Landing-file scans and ingestion against Python's csv module, plus reject reasons."""

from __future__ import annotations

from collections import defaultdict

import brute
from brute import rows
from catalog_enrich.plans import jobs
from catalog_enrich.sources.tables import read_table

SEP = {"csv": ",", "tsv": "\t"}


def _text_files(spark, base):
    files = {r["file_id"]: r for r in rows(read_table(spark, base, "feed_files"))}
    lines = defaultdict(list)
    for r in rows(read_table(spark, base, "feed_lines")):
        lines[r["file_id"]].append((r["line_no"], bytes(r["line_bytes"])))
    out = {}
    for fid, f in files.items():
        if f["extension"] not in SEP:
            continue
        ls = sorted(lines.get(fid, []))
        try:
            texts = [(n, b.decode("utf-8")) for n, b in ls]
            enc = "utf-8"
        except UnicodeDecodeError:
            texts = [(n, b.decode("latin-1")) for n, b in ls]
            enc = "latin-1"
        out[fid] = (f, enc, texts)
    return out


def _kept(f, texts):
    sep = SEP[f["extension"]]
    if not texts or texts[0][0] != 1:
        return None, []
    header = brute.split_line(texts[0][1], sep) if texts[0][1] else [""]
    kept = []
    for n, t in texts[1:]:
        if t.strip() == "":
            continue
        fields = brute.split_line(t, sep)
        if len(fields) <= len(header):
            kept.append((n, fields + [None] * (len(header) - len(fields))))
    return header, kept


def test_scan_csv_and_tsv_match_csv_module(spark, sf001):
    files = _text_files(spark, sf001)
    for ext, job in [("csv", jobs.scan_csv), ("tsv", jobs.scan_tsv)]:
        expected = set()
        for fid, (f, enc, texts) in files.items():
            if f["extension"] != ext or enc != "utf-8":
                continue
            header, kept = _kept(f, texts)
            for pos, (_, fields) in enumerate(kept):
                for col, val in zip(header, fields):
                    expected.add((fid, pos, col, val if val != "" else None))
        got = {(r["file_id"], r["row_number"], r["column"], r["value"]) for r in rows(job(spark, sf001))}
        assert got == expected, ext


def test_encoding_and_bad_lines(spark, sf001):
    files = _text_files(spark, sf001)
    enc = {(r["file_id"]): r["encoding"] for r in rows(jobs.scan_encoding_fallback(spark, sf001))}
    assert enc == {fid: e for fid, (f, e, texts) in files.items() if texts}
    bad = {(r["file_id"], r["line_no"]) for r in rows(jobs.scan_bad_lines(spark, sf001))}
    expected = set()
    for fid, (f, e, texts) in files.items():
        if not texts:
            continue
        header = brute.split_line(texts[0][1], SEP[f["extension"]])
        for n, t in texts[1:]:
            if t.strip() and len(brute.split_line(t, SEP[f["extension"]])) > len(header):
                expected.add((fid, n))
    assert bad == expected


def test_ingest_lineage_is_dense_and_rows_match(spark, sf001):
    files = _text_files(spark, sf001)
    staged = rows(jobs.ingest_directory(spark, sf001))
    per_file = defaultdict(list)
    for r in staged:
        per_file[r["source_filename"]].append(r["row_number"])
    for name, nums in per_file.items():
        assert sorted(nums) == list(range(len(nums))), name
    expected_text = sum(len(_kept(f, texts)[1]) for f, _, texts in files.values())
    sheets = rows(read_table(spark, sf001, "sheet_rows"))
    xlsx = {r["file_id"] for r in rows(read_table(spark, sf001, "feed_files")) if r["extension"] == "xlsx"}
    expected_xlsx = sum(1 for r in sheets
                        if r["file_id"] in xlsx and r["sheet_ord"] == 0 and r["row_index"] > 0)
    assert len(staged) == expected_text + expected_xlsx
    assert all(r["category_description"] is not None for r in staged)


def test_rejects_and_supported_files_partition(spark, sf001):
    rejects = {r["file_id"]: r["reason"] for r in rows(jobs.ingest_rejects(spark, sf001))}
    files = {r["file_id"]: r for r in rows(read_table(spark, sf001, "feed_files"))}
    assert all(files[f]["extension"] == "xls" for f, why in rejects.items() if why == "unsupported")
    staged_names = {r["source_filename"] for r in rows(jobs.add_lineage(spark, sf001))}
    considered = {f for f, r in files.items() if r["extension"] in ("csv", "tsv", "xlsx", "xls")}
    for fid in considered:
        assert (fid in rejects) != (files[fid]["file_name"] in staged_names), files[fid]


def test_manifest_and_newest(spark, sf001):
    files = rows(read_table(spark, sf001, "feed_files"))
    manifest = {r["file_id"] for r in rows(jobs.file_manifest(spark, sf001))}
    assert manifest == {r["file_id"] for r in files if r["extension"] in ("xlsx", "xls", "csv", "tsv")}
    csvs = [r for r in files if r["file_name"].endswith(".csv")]
    best = max(csvs, key=lambda r: (r["modified_at"], [-ord(c) for c in r["path"]]))
    (got,) = rows(jobs.newest_file(spark, sf001))
    assert got["file_id"] == best["file_id"]


def test_ingest_outputs_agree_with_direct_scans(spark, sf001):
    from catalog_enrich.plans.ingest import ingest_directory
    from catalog_enrich.session import new_run_dir
    files, lines, sheets = (read_table(spark, sf001, t) for t in ("feed_files", "feed_lines", "sheet_rows"))
    res = ingest_directory(files, lines, sheets, new_run_dir(spark, "ingest-test"))
    direct_rejects = jobs.ingest_rejects(spark, sf001).collect()
    direct_quarantine = jobs.scan_bad_lines(spark, sf001).collect()
    assert sorted(map(tuple, res.rejects.collect())) == sorted(map(tuple, direct_rejects))
    assert sorted(map(tuple, res.quarantine.collect())) == sorted(map(tuple, direct_quarantine))
