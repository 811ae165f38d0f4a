"""Category runs: written outputs, reruns, audits and the reports built on run rows."""

from __future__ import annotations

import uuid
from collections import Counter

from pyspark.sql import functions as F

from brute import rows
from catalog_enrich.operators import reports
from catalog_enrich.operators.taxonomy import Vocabulary
from catalog_enrich.plans import jobs
from catalog_enrich.plans import run as run_plan
from catalog_enrich.session import shared_dir
from catalog_enrich.sinks import writers
from catalog_enrich.sources.tables import read_table


def _run(spark, base, out, categories=None):
    return run_plan.run_category_extraction(
        read_table(spark, base, "inventory"), read_table(spark, base, "model_replies"),
        read_table(spark, base, "taxonomy_rows"), out, categories or ["Beef Chuck"],
        cache_dir=f"{out}/cache")


def _key(r):
    return tuple(sorted((k, v) for k, v in r.items()))


def test_run_outputs_audit_and_rerun(spark, odd):
    out = f"{shared_dir(spark)}/test-run-{uuid.uuid4().hex[:8]}"
    first = _run(spark, odd, out)
    a = Counter(_key(r) for r in rows(first.rows.select(*run_plan.RUN_COLUMNS)))
    assert {r["state"] for r in rows(first.audit)} == {"ok"}
    (log,) = rows(first.log)
    flagged = sum(1 for k in a.elements() if dict(k)["status"] == "flagged")
    assert log["exit_code"] == (1 if flagged else 0) and log["total_rows"] == sum(a.values())
    again = _run(spark, odd, out)
    b = Counter(_key(r) for r in rows(again.rows.select(*run_plan.RUN_COLUMNS)))
    assert a == b
    csv_back = writers.read_review_csv(spark, f"{out}/review")
    assert csv_back.count() == sum(a.values())
    assert {r["state"] for r in rows(again.audit)} == {"ok"}
    cache = rows(again.cache)
    assert len(cache) == jobs.cache_merge(spark, odd).count()


def test_category_parquet_replaces_only_run_categories(spark, odd):
    out = f"{shared_dir(spark)}/test-parquet-{uuid.uuid4().hex[:8]}"
    vocab = Vocabulary.from_taxonomy(read_table(spark, odd, "taxonomy_rows"))
    inv, rep = read_table(spark, odd, "inventory"), read_table(spark, odd, "model_replies")
    both = run_plan.category_run_rows(inv, rep, vocab, ["Beef Chuck", "Beef Loin"])
    writers.write_category_parquet(both, out)
    only_chuck = run_plan.category_run_rows(inv, rep, vocab, ["Beef Chuck"]).limit(5)
    writers.write_category_parquet(only_chuck, out)
    counts = {r["category_slug"]: r["count"] for r in rows(spark.read.parquet(out).groupBy("category_slug").count())}
    assert counts["beef_chuck"] == 5
    assert counts["beef_loin"] == both.filter(F.col("category") == "Beef Loin").count()


def test_reports_on_run_rows(spark, odd):
    vocab = Vocabulary.from_taxonomy(read_table(spark, odd, "taxonomy_rows"))
    run_rows = run_plan.category_run_rows(read_table(spark, odd, "inventory"),
                                          read_table(spark, odd, "model_replies"), vocab,
                                          ["Beef Chuck", "Beef Loin", "Beef Rib"]).cache()
    data = rows(run_rows)
    summary = {r["category"]: r for r in rows(reports.run_summary(run_rows))}
    assert summary[None]["rows"] == len(data)
    assert summary[None]["flagged_rows"] == sum(1 for r in data if r["status"] == "flagged")
    for cat in ["Beef Chuck", "Beef Loin", "Beef Rib"]:
        mine = [r for r in data if r["category"] == cat]
        assert summary[cat]["rows"] == len(mine)
        assert summary[cat]["clean_rows"] + summary[cat]["flagged_rows"] == len(mine)
    shares = Counter()
    for r in rows(reports.attribute_breakdown(run_rows)):
        shares[(r["category"], r["attribute"])] += r["percent"]
    assert all(v <= 100.0 + 1e-9 for v in shares.values())
    top = rows(reports.top_values(run_rows))
    by = {}
    for r in top:
        by.setdefault((r["category"], r["attribute"]), []).append(r)
    for (cat, attr), lst in by.items():
        lst.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in lst] == list(range(1, len(lst) + 1))
        vals = Counter(r[attr] for r in data if r["category"] == cat and r[attr] is not None)
        expected = sorted(vals.items(), key=lambda kv: (-kv[1], kv[0]))[:len(lst)]
        assert [(r["value"], r["count"]) for r in lst] == expected
    for r in rows(reports.low_confidence_samples(run_rows)):
        assert r["rank"] <= 3 and (r["snippet"] is None or len(r["snippet"]) <= 63)
    reasons = rows(reports.review_reasons(run_rows.filter(F.col("status") == "flagged")))
    assert {(r["source_filename"], r["row_number"]) for r in reasons} == {
        (r["source_filename"], r["row_number"]) for r in data if r["status"] == "flagged"}
    fam = rows(reports.product_family(run_rows.filter(F.col("size") == 10.0)))
    assert all(not r["product_family"].endswith("10.0") for r in fam)
    run_rows.unpersist()


def test_rerun_with_model_calls_sends_no_cached_request(spark, odd):
    from catalog_enrich.inference import model_calls
    from catalog_enrich.operators.cache import cache_merge

    out = f"{shared_dir(spark)}/test-resume-{uuid.uuid4().hex[:8]}"
    inv, rep = read_table(spark, odd, "inventory"), read_table(spark, odd, "model_replies")
    tax = read_table(spark, odd, "taxonomy_rows")
    v1 = rep.filter(F.col("prompt_version") == "v1")

    def with_log(requests):
        return model_calls.attach_logged_attempts(requests, v1, "compact-chat-1")

    def once():
        return run_plan.run_category_extraction(
            inv, rep, tax, out, ["Beef Chuck"], client_factory=model_calls.LoggedReplyClient,
            prepare_requests=with_log, requests_per_minute=60000, backoff=())

    first = once()
    first_rows = Counter(_key(r) for r in rows(first.rows.select(*run_plan.RUN_COLUMNS)))
    second = once()
    assert Counter(_key(r) for r in rows(second.rows.select(*run_plan.RUN_COLUMNS))) == first_rows
    plain = _run(spark, odd, f"{out}-plain")
    assert Counter(_key(r) for r in rows(plain.rows.select(*run_plan.RUN_COLUMNS))) == first_rows
    cached = {(r["context"], r["description"]) for r in rows(cache_merge(rep))
              if r["model"] == "compact-chat-1" and r["prompt_version"] == "v1"}
    for res in (first, second):
        sent = {(r["context"], r["description"]) for r in rows(res.sent)}
        assert not (sent & cached)


def test_rows_lost_on_the_way_to_the_files_show_in_the_audit(spark, odd, monkeypatch):
    out = f"{shared_dir(spark)}/test-loss-{uuid.uuid4().hex[:8]}"
    write = writers.write_category_parquet
    monkeypatch.setattr(writers, "write_category_parquet",
                        lambda rows, *args: write(rows.filter((F.col("status") == "clean") & (F.col("row_number") % 2 == 0)), *args))
    states = {r["status"]: r for r in rows(_run(spark, odd, out).audit)}
    assert states["clean"]["state"] == "mismatch" and 0 < states["clean"]["written"] < states["clean"]["expected"]
    assert states["flagged"]["state"] == "missing" and states["flagged"]["written"] == 0


def test_log_lists_every_written_file(spark, odd):
    out = f"{shared_dir(spark)}/test-log-{uuid.uuid4().hex[:8]}"
    log = rows(_run(spark, odd, out, ["Beef Chuck", "No Such Category"]).log)[0]
    files = writers.list_files(spark, f"{out}/scored") + writers.list_files(spark, f"{out}/review")
    assert [f.split("/scored/")[-1].split("/review/")[-1] for f in log["output_files"]] == sorted(
        [f.split("/scored/")[-1].split("/review/")[-1] for f in files], key=[
            f.split("/scored/")[-1].split("/review/")[-1] for f in log["output_files"]].index)


def test_reasons_score_every_row_once(spark, odd):
    from catalog_enrich.operators.cleaning import quality_split

    # Made up for the test: a clean row, one without a description, a low score and an unknown unit.
    scored = spark.createDataFrame(
        [("a.csv", 1, False, False, False, False, 95, 0.95, False), ("a.csv", 2, True, False, False, False, 0, 0.0, True),
         (None, None, False, False, False, False, 55, 0.55, True), ("a.csv", 2, False, False, False, True, 85, 0.85, True)],
        "source_filename string, row_number long, failure boolean, cut_invalid boolean, grade_invalid boolean, "
        "unit_invalid boolean, points int, confidence double, needs_review boolean")
    got = Counter(tuple(r) for r in reports.review_reasons(quality_split(scored)).collect())
    assert got == Counter([("a.csv", 2, "failure"), ("a.csv", 2, "low_confidence"), (None, None, "low_score"),
                           ("a.csv", 2, "bad_unit")])
    plan = jobs.review_reasons(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(") == 1  # the search for cuts in a description


def test_usable_replies_are_found_without_a_filter_that_parses(spark):
    from catalog_enrich.operators.cache import cache_merge

    # Replies made up for the test: an older usable one, a newer broken one, and a request with none usable.
    replies = spark.createDataFrame(
        [(1, "c", "x", '{"grade": "Choice"}', "2026-01-01"), (2, "c", "x", "{broken", "2026-01-02"),
         (3, "c", "y", None, "2026-01-01"), (4, None, None, "{}", "2026-01-01"), (4, None, None, "{}", "2026-01-01")],
        "reply_id long, context string, description string, response string, day string").selectExpr(
        "*", "'m' AS model", "'v1' AS prompt_version", "cast(day AS timestamp) AS requested_at")
    merged = cache_merge(replies)
    assert {(r.context, r.description, r.reply_id) for r in merged.collect()} == {("c", "x", 1), (None, None, 4)}
    assert merged.count() == 2
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "from_json" in line]
