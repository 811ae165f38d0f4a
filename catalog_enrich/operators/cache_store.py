"""Persisted reply cache: immutable snapshots, replaced atomically.

Each merge writes a complete new snapshot folder (``snapshot=<sortable id>``);
readers take the newest snapshot whose ``_SUCCESS`` marker exists.  A writer
that dies half-way leaves an unmarked folder that no reader ever sees, so the
cache is always either the old or the new complete table.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_enrich.operators.cache import CACHE_COLUMNS, REQUEST_KEY

CACHE_DDL = ("context string, description string, model string, prompt_version string, "
             "reply_id bigint, response string, requested_at timestamp")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest_snapshot(spark: SparkSession, cache_dir: str) -> str | None:
    """Path of the newest complete snapshot, or None."""
    root, fs = _fs(spark, cache_dir)
    if not fs.exists(root):
        return None
    done = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("snapshot="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(marker):
                done.append(st.getPath().toString())
    return sorted(done)[-1] if done else None


def read_cache(spark: SparkSession, cache_dir: str) -> DataFrame:
    """The current cache table (empty when no snapshot exists yet)."""
    snap = latest_snapshot(spark, cache_dir)
    if snap is None:
        return spark.createDataFrame([], CACHE_DDL)
    return spark.read.schema(CACHE_DDL).parquet(snap)


def write_cache_snapshot(new_entries: DataFrame, cache_dir: str) -> DataFrame:
    """Merge usable entries into the cache and publish the result as a new snapshot.

    Per request key the entry with the latest ``requested_at``, then highest
    ``reply_id``, wins, whether it is old or new.
    """
    spark = new_entries.sparkSession
    old = read_cache(spark, cache_dir)
    both = old.unionByName(new_entries.select(*CACHE_COLUMNS))
    best = F.max_by(F.struct("reply_id", "response", "requested_at"),
                    F.struct("requested_at", "reply_id"))
    merged = (both.groupBy(*REQUEST_KEY).agg(best.alias("r"))
              .select(*REQUEST_KEY, "r.reply_id", "r.response", "r.requested_at"))
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{cache_dir.rstrip('/')}/snapshot={stamp}-{uuid.uuid4().hex[:8]}"
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.schema(CACHE_DDL).parquet(path)
