"""Session settings and shared storage locations.

Large runs rely on adaptive execution: AQE coalesces small shuffle partitions,
turns joins against small runtime results into broadcast joins, and splits
skewed join partitions (one product code or description may hold a large share
of all rows).  Intermediate tables and checkpoints live under the shared folder
named by ``spark.checkpoint.dir``; nothing is written to a machine-local path
unless the caller supplies one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job of this package expects.  They are safe defaults for a
#: cluster too: ANSI mode stays on, time is UTC, AQE handles skew at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "snappy",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` to a running session (runtime settings only)."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # a static setting on a running session: keep the cluster's value
            pass
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the SparkContext checkpoint
    directory).  On a cluster it must be configured.  Only a local-mode session
    without one (a developer machine, a test) gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    value = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not value:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        value = tempfile.mkdtemp(prefix="catalog-enrich-")
        spark.conf.set("spark.checkpoint.dir", value)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(value.rstrip("/") + "/checkpoints")
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared folder for one run's outputs."""
    return f"{shared_dir(spark)}/{label}/run-{uuid.uuid4().hex[:12]}"
