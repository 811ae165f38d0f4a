"""A ledger of model calls that loses little when a run stops.

Replies cost money and time, so they are written while a run goes on.  The open requests
are written once, then sent in portions of a few minutes' worth of the request budget.
Each portion is committed as a whole before the next one starts: a run that stops keeps
all finished portions, and the next run reads the ledger and sends only the rest.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_enrich.inference.model_calls import OUTCOME_DDL, model_infer

#: Time between two commits when the request budget is used up.
COMMIT_MINUTES = 10
#: Requests are dealt to portions by a hash below this number.
DRAWS = 1 << 30


def read_ledger(spark: SparkSession, folder: str) -> DataFrame | None:
    """All committed attempts with the ``part`` they came in, or None without a ledger."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/attempts")
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return None
    return spark.read.schema(f"{OUTCOME_DDL}, part string").parquet(f"{folder}/attempts")


def send_in_portions(requests: DataFrame, client_factory: Callable[[], object], folder: str,
                     requests_per_minute: float = 100.0, portion: int | None = None, **options) -> DataFrame:
    """Send all requests and return this call's attempts, read back from the ledger in ``folder``.

    ``requests`` are those of :func:`model_infer`, which also takes the ``options``.  A ``portion`` is the
    number of requests between two commits; without one it follows from the budget.
    """
    spark, run = requests.sparkSession, uuid.uuid4().hex
    portion = portion or max(1, int(requests_per_minute * COMMIT_MINUTES))
    # Sorted by draw, so that a portion reads only its own stretch of the table.
    (requests.withColumn("draw", F.pmod(F.xxhash64("request_key"), F.lit(DRAWS)))
     .repartitionByRange("draw").sortWithinPartitions("draw").write.parquet(f"{folder}/requests/{run}"))
    waiting = spark.read.parquet(f"{folder}/requests/{run}")
    portions = max(1, math.ceil(waiting.count() / portion))
    for i in range(portions):
        of_portion = (F.col("draw") >= i * DRAWS // portions) & (F.col("draw") < (i + 1) * DRAWS // portions)
        attempts = model_infer(waiting.filter(of_portion).drop("draw"), client_factory, requests_per_minute, **options)
        attempts.write.parquet(f"{folder}/attempts/part={run}-{i:06}")
    return read_ledger(spark, folder).filter(F.col("part").startswith(run)).drop("part")
