"""Jobs compared with the reference SQL kept beside them, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from catalog_enrich.functions import replies
from catalog_enrich.operators import cleaning, extraction, quality, reports, rules, scoring, taxonomy
from catalog_enrich.plans import run as run_plan
from catalog_enrich.sinks import writers
from catalog_enrich.plans import jobs
from catalog_enrich.sources import feeds

CASES = {
    "stock_valuation_by_family": reports.STOCK_VALUATION_BY_FAMILY_SQL,
    "transform_product_export": cleaning.TRANSFORM_PRODUCT_EXPORT_SQL,
    "extract_dynamic": extraction.EXTRACT_DYNAMIC_SQL,
    "extract_categories": extraction.EXTRACT_CATEGORIES_SQL,
    "approx_top_descriptions": reports.APPROX_TOP_DESCRIPTIONS_SQL,
    "schema_check": quality.SCHEMA_CHECK_SQL,
    "run_category_extraction": run_plan.RUN_CATEGORY_EXTRACTION_SQL,
    "resume_extraction_run": run_plan.RESUME_EXTRACTION_RUN_SQL,
    "audit_outputs": run_plan.AUDIT_OUTPUTS_SQL,
    "write_review_csv": writers.WRITE_REVIEW_CSV_SQL,
    "write_category_parquet": writers.WRITE_CATEGORY_PARQUET_SQL,
    "summary_stats": reports.SUMMARY_STATS_SQL,
    "run_summary": reports.RUN_SUMMARY_SQL,
    "attribute_breakdown": reports.ATTRIBUTE_BREAKDOWN_SQL,
    "top_values": reports.TOP_VALUES_SQL,
    "low_confidence_samples": reports.LOW_CONFIDENCE_SAMPLES_SQL,
    "product_family": reports.PRODUCT_FAMILY_SQL,
    "family_supplier_overlap": reports.FAMILY_SUPPLIER_OVERLAP_SQL,
    "supplier_file_summary": reports.SUPPLIER_FILE_SUMMARY_SQL,
    "review_reasons": reports.REVIEW_REASONS_SQL,
    "extract_hybrid": extraction.EXTRACT_HYBRID_SQL,
    "process_category_batch": extraction.PROCESS_CATEGORY_BATCH_SQL,
    "quality_split": extraction.QUALITY_SPLIT_SQL,
    "extract_brand": rules.EXTRACT_BRAND_SQL,
    "backfill_attributes": extraction.BACKFILL_ATTRIBUTES_SQL,
    "canonical_subprimal": taxonomy.CANONICAL_SUBPRIMAL_SQL,
    "canonical_grade": taxonomy.CANONICAL_GRADE_SQL,
    "score_confidence": scoring.SCORE_CONFIDENCE_SQL,
    "parse_responses": replies.PARSE_RESPONSES_SQL,
    "check_response_fields": replies.CHECK_RESPONSE_FIELDS_SQL,
    "cache_merge": replies.CACHE_MERGE_SQL,
    "retry_until_parsed": replies.RETRY_UNTIL_PARSED_SQL,
    "cache_lookup": replies.CACHE_LOOKUP_SQL,
    "cache_stats": replies.CACHE_STATS_SQL,
    "extract_subprimal": taxonomy.EXTRACT_SUBPRIMAL_SQL,
    "trim_strings": cleaning.TRIM_STRINGS_SQL,
    "merge_descriptions": cleaning.MERGE_DESCRIPTIONS_SQL,
    "cut_taxonomy": taxonomy.CUT_TAXONOMY_SQL,
    "grade_taxonomy": taxonomy.GRADE_TAXONOMY_SQL,
    "vocabulary_terms": taxonomy.VOCABULARY_TERMS_SQL,
    "route_category": taxonomy.ROUTE_CATEGORY_SQL,
    "infer_primal": taxonomy.INFER_PRIMAL_SQL,
    "taxonomy_lookup": taxonomy.TAXONOMY_LOOKUP_SQL,
    "categorize": rules.CATEGORIZE_SQL,
    "extract_grade": rules.EXTRACT_GRADE_SQL,
    "extract_size": rules.EXTRACT_SIZE_SQL,
    "extract_bone_in": rules.EXTRACT_BONE_IN_SQL,
    "category_counts": reports.CATEGORY_COUNTS_SQL,
    "exact_match_flag": reports.EXACT_MATCH_FLAG_SQL,
    "first_n_per_category": reports.FIRST_N_PER_CATEGORY_SQL,
    "estimate_cost": reports.ESTIMATE_COST_SQL,
    "code_description_conflicts": reports.CODE_DESCRIPTION_CONFLICTS_SQL,
    "filter_category_exact": cleaning.FILTER_CATEGORY_EXACT_SQL,
    "filter_category_contains": cleaning.FILTER_CATEGORY_CONTAINS_SQL,
    "union_categories": cleaning.UNION_CATEGORIES_SQL,
    "dedupe_records": cleaning.DEDUPE_RECORDS_SQL,
    "project_output": cleaning.PROJECT_OUTPUT_SQL,
    "rename_columns": cleaning.RENAME_COLUMNS_SQL,
    "zscore_outliers": quality.ZSCORE_OUTLIERS_SQL,
    "rare_values": quality.RARE_VALUES_SQL,
    "rule_violations": quality.RULE_VIOLATIONS_SQL,
    "request_keys": replies.REQUEST_KEYS_SQL,
    "file_manifest": feeds.FILE_MANIFEST_SQL,
    "newest_file": feeds.NEWEST_FILE_SQL,
}


def _norm(v):
    if isinstance(v, float):
        return "NaN" if v != v else float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def _duck(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ["inventory", "model_replies", "product_export", "feed_files", "feed_lines",
                 "sheet_rows", "taxonomy_rows"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(v) for v in row) for row in res.fetchall()]


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_job_matches_reference_sql(spark, data_root, name, scale):
    base = os.path.join(data_root, scale)
    cols, expected = _duck(base, CASES[name])
    df = getattr(jobs, name)(spark, base)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    expected = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in expected]
    got = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in got]
    assert Counter(got) == Counter(expected)
