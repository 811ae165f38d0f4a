"""Rare values are found without gathering all rows of a frequent value in one task."""

from __future__ import annotations

from catalog_enrich.operators import quality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rare_values_do_not_gather_rows_by_value(spark, odd):
    plan = _plan(quality.rare_values(spark.read.parquet(f"{odd}/inventory.parquet"), ["location"]))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
