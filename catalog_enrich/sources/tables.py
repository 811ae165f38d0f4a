"""Reading the catalog tables.

Tables are Parquet folders or files named ``<base>/<name>.parquet``.  Reads are
lazy; Catalyst prunes columns and pushes filters into the scan.

A table stored as a few large row groups scans as a few tasks, and the
row-level work that follows (regex rules, JSON parsing) would run on just those
tasks.  :func:`read_table` therefore spreads a scan that yields fewer
partitions than the cluster has cores over all cores.  On large inputs the scan
already has many more partitions than cores and nothing is added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("feed_files", "feed_lines", "sheet_rows", "inventory", "model_replies",
          "product_export", "taxonomy_rows")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin repartition ``df`` only when it has fewer than ``min_partitions`` partitions."""
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access: leave the scan as planned
        return df
    return df.repartition(target) if partitions < target else df


def read_table(spark: SparkSession, base_dir: str, name: str, spread_rows: bool = True) -> DataFrame:
    """Lazily read table ``name`` from ``base_dir``, spread over the cluster's cores if it is narrow."""
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    return spread(df) if spread_rows else df
