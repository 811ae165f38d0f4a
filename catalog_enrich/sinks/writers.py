"""Writers for run outputs: review CSVs, typed Parquet, the staged inventory and the run log.

Outputs are partitioned by ``category_slug`` (and ``status`` for the review
CSVs) and written with dynamic partition overwrite, so rerunning a category
replaces exactly that category's files and leaves the others untouched.  Each
writer returns what it wrote as a DataFrame read back from storage.
"""

from __future__ import annotations

import datetime as _dt
import json

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from catalog_enrich.functions.text import slug, slug_text
from catalog_enrich.operators.cleaning import OUTPUT_COLUMNS

OUTPUT_SCHEMA_DDL = ("source_filename string, row_number bigint, product_code string, "
                     "product_description string, category_description string, subprimal string, "
                     "grade string, size double, size_uom string, brand string, bone_in boolean, "
                     "confidence double")


#: CSV settings that give back every value as it was: spaces, quotes, line breaks, empty texts and nulls.
CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "nullValue": r"\N", "escape": '"'}


def _has_data(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def observed_counts(counts: Observation, names: list[str]) -> dict[str, int]:
    """Counts taken during a write that has ended.

    When Spark finds while planning that there are no rows, it drops the observation
    with them, and asking for it fails: then all counts are 0.
    """
    try:
        return counts.get
    except Py4JJavaError:
        return dict.fromkeys(names, 0)


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Data files below ``path`` (recursive), for run logs and audits."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    it = fs.listFiles(hpath, True)
    out = []
    while it.hasNext():
        p = it.next().getPath().toString()
        name = p.rsplit("/", 1)[-1]
        if not name.startswith(("_", ".")) and p.endswith(suffix):
            out.append(p)
    return sorted(out)


def write_review_csv(run_rows: DataFrame, path: str, categories: list[str] | None = None) -> DataFrame:
    """A clean and a flagged CSV (with header) per category, only for non-empty sets.

    A set that an earlier run wrote and this one leaves empty is replaced too, for
    the categories that have rows and for the requested ``categories``.
    Returns ``category_slug, status, rows`` read back from the written files.
    """
    out = run_rows.select(slug(F.col("category")).alias("category_slug"), "status", *OUTPUT_COLUMNS)
    # The sets are noted on the way to the files: asking for them would read all rows again.
    sets = Observation()
    noted = out.observe(sets, F.to_json(F.collect_set(F.array("category_slug", "status"))).alias("sets"))
    # Rebalance (AQE) groups rows by output folder into partitions of the
    # advisory size and splits a category holding a large share of the rows
    # over several tasks, so files are neither tiny nor huge.
    (noted.hint("rebalance", "category_slug", "status").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").options(**CSV_OPTIONS)
     .partitionBy("category_slug", "status").csv(path))
    spark = run_rows.sparkSession
    written = set(map(tuple, json.loads(observed_counts(sets, []).get("sets", "[]"))))
    for name in {*map(slug_text, categories or []), *(s for s, _ in written)}:
        for status in ("clean", "flagged"):
            if (name, status) not in written:
                _write_empty_set(spark, f"{path}/category_slug={_folder(name)}/status={status}")
    return read_review_csv(run_rows.sparkSession, path).groupBy("category_slug", "status").agg(
        F.count(F.lit(1)).alias("rows"))


def read_review_csv(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the review CSVs with their typed output columns and partition values."""
    if not _has_data(spark, path):
        return spark.createDataFrame([], OUTPUT_SCHEMA_DDL + ", category_slug string, status string")
    # Partition columns named in the schema are filled from the folder names.
    return (spark.read.schema(OUTPUT_SCHEMA_DDL + ", category_slug string, status string")
            .options(**CSV_OPTIONS).option("multiLine", True).csv(path))


def _folder(value: str) -> str:
    """A partition value as Spark writes it in a folder name."""
    return "".join(f"%{ord(c):02X}" if c < " " or c in "\"#%'*/:=?\\\x7f{[]^" else c for c in value)


def _write_empty_set(spark: SparkSession, path: str) -> None:
    """Let Spark overwrite an output folder with an output that has no rows and so no files."""
    if _has_data(spark, path):
        (spark.range(0).select("id", F.col("id").alias("part")).write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy("part").parquet(path))


def write_category_parquet(run_rows: DataFrame, path: str, categories: list[str] | None = None) -> DataFrame:
    """Typed rows per category as Parquet; only this run's categories are replaced.

    ``categories`` names all that the rows may have; those that now have none are replaced by nothing.
    Returns ``category_slug, rows`` for the categories of this run, read back.
    """
    spark, out = run_rows.sparkSession, run_rows.withColumn("category_slug", slug(F.col("category")))
    names = sorted(set(map(slug_text, categories)) if categories
                   else {r[0] for r in out.select("category_slug").distinct().collect()})
    # Counted on the way to the files: asking the rows again would extract them again.
    rows = Observation()
    if names:
        out = out.observe(rows, *[F.count_if(F.col("category_slug") == name).alias(str(i)) for i, name in enumerate(names)])
    (out.hint("rebalance", "category_slug").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("category_slug").parquet(path))
    counts = observed_counts(rows, [str(i) for i in range(len(names))]) if names else {}
    filled = [name for i, name in enumerate(names) if counts[str(i)]]
    for name in set(names) - set(filled):
        _write_empty_set(spark, f"{path}/category_slug={_folder(name)}")
    return (spark.read.schema(out.schema).parquet(path).filter(F.col("category_slug").isin(filled))
            .groupBy("category_slug").agg(F.count(F.lit(1)).alias("rows")))


def stage_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write the staged rows as Parquet and return them read back; empty input writes nothing."""
    spark = df.sparkSession
    if df.isEmpty():
        return spark.createDataFrame([], df.schema)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_run_log(figures: DataFrame, path: str) -> DataFrame:
    """Write the run's JSON log (figures, output files, exit code, run timestamp) and return it.

    ``figures`` is one row of ``total_rows, clean_rows, flagged_rows, mean_confidence, bone_in_rows``
    and ``output_files``.
    """
    run_at = _dt.datetime.now(_dt.timezone.utc).isoformat()
    log = figures.select(
        "total_rows", "clean_rows", "flagged_rows", "mean_confidence", "bone_in_rows",
        F.when(F.col("flagged_rows") > 0, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("exit_code"),
        "output_files", F.lit(run_at).alias("run_at"))
    log.coalesce(1).write.mode("overwrite").json(path)
    return figures.sparkSession.read.schema(log.schema).json(path)


def write_parquet_and_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet (``path/parquet``) and CSV with header (``path/csv``); return the Parquet."""
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(f"{path}/parquet")
    back = spark.read.parquet(f"{path}/parquet")
    back.write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{path}/csv")
    return back


def read_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV files with every column as a string (codes keep their leading zeros)."""
    return spark.read.options(**CSV_OPTIONS).option("inferSchema", False).option("multiLine", True).csv(path)


def _run_counts_sql(keys: str) -> str:
    from catalog_enrich.operators.extraction import hybrid_rows_sql
    return (hybrid_rows_sql(["Beef Chuck"], "contains")
            + f"SELECT {keys}, count(*) AS rows FROM runrows GROUP BY ALL")


# Reference SQL (DuckDB dialect): rows per written set of a beef chuck run.
WRITE_REVIEW_CSV_SQL = _run_counts_sql("replace(lower(category), ' ', '_') AS category_slug, status")
WRITE_CATEGORY_PARQUET_SQL = _run_counts_sql("replace(lower(category), ' ', '_') AS category_slug")
