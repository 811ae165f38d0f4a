"""Landing-folder ingestion: staged inventory, rejected files and quarantined lines.

The staged table keeps every pass-through column of the supplier files in an
``extras`` map next to the three standard columns and the lineage key
``(source_filename, row_number)``.  Outputs are written once and read back, so
later stages never recompute parsing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from catalog_enrich.sources import feeds


@dataclass
class IngestResult:
    staged: DataFrame
    rejects: DataFrame
    quarantine: DataFrame


def ingest_directory(feed_files: DataFrame, feed_lines: DataFrame, sheet_rows: DataFrame,
                     out_dir: str) -> IngestResult:
    """Ingest every supported landing file into ``out_dir/staged`` (Parquet).

    Also writes ``out_dir/rejects`` (skipped files with the reason) and
    ``out_dir/quarantine`` (lines with more fields than their header).  With no
    rows to stage, nothing is written for the staged table.
    """
    spark = feed_files.sparkSession
    # Lines are parsed once: the staged rows and the quarantine both read this
    # (spilling to disk if needed); rejects come from the written staged table.
    parsed = feeds.parsed_lines(feed_files, feed_lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        staged = feeds.staged_rows(feed_files, feed_lines, sheet_rows, parsed)
        staged_path = f"{out_dir}/staged"
        staged.write.mode("errorifexists").parquet(staged_path)
        staged_back = spark.read.parquet(staged_path)
        feeds.scan_bad_lines(feed_files, feed_lines, parsed).write.mode("overwrite").parquet(
            f"{out_dir}/quarantine")
    finally:
        parsed.unpersist()
    rejects = feeds.rejects_from_staged(feed_files, staged_back, sheet_rows)
    rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects")
    if staged_back.isEmpty():
        _remove_own_folder(spark, staged_path)  # created above by this run
        staged_back = spark.createDataFrame([], staged.schema)
    return IngestResult(staged_back, spark.read.parquet(f"{out_dir}/rejects"),
                        spark.read.parquet(f"{out_dir}/quarantine"))


def _remove_own_folder(spark, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
