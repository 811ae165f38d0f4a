"""Tables that a stream publishes batch by batch, each in a folder of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def publish(rows: DataFrame, folder: str, kind: str, batch: int) -> None:
    """Write ``rows`` as ``<kind>=<batch>``; a batch repeated after a crash replaces its own unfinished files."""
    rows.write.mode("overwrite").parquet(f"{folder}/{kind}={batch}")


def published(spark: SparkSession, folder: str, kind: str) -> list[int]:
    """Numbers of the batches that were written completely, in order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{kind}=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(int(file.getPath().getParent().getName().removeprefix(f"{kind}=")) for file in found or [])
