"""Physical plans: no Python evaluation in the row-level jobs, bounded windows, partial aggregation."""

from __future__ import annotations

from catalog_enrich.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_extraction_stays_in_the_jvm(spark, odd):
    for job in [jobs.extract_hybrid, jobs.extract_dynamic, jobs.categorize, jobs.parse_responses,
                jobs.scan_csv, jobs.ingest_rejects]:
        plan = _plan(job(spark, odd))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_top_n_windows_are_limited_before_the_shuffle(spark, odd):
    plan = _plan(jobs.first_n_per_category(spark, odd))
    assert "WindowGroupLimit" in plan


def test_scan_prunes_columns(spark, odd):
    plan = _plan(jobs.extract_grade(spark, odd))
    assert "on_hand" not in plan.split("ReadSchema")[-1].split("\n")[0]
