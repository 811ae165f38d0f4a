"""Health of model calls, kept current from the stream of logged replies.

Calls are told apart by ``reply_id`` and counted per day, model and prompt version in
the stream's own state, which the checkpoint folder keeps: a restart goes on where the
last batch ended, and calls that arrive twice or late are counted right.  The state
holds one id per call; for very long logs use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).  After each batch the whole
result, which is small, is written beside the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from catalog_enrich.functions.replies import USABLE_STATUSES, with_parsed_reply
from catalog_enrich.operators.reports import PRICE_PER_1K_TOKENS, TOKENS_PER_ROW
from catalog_enrich.streaming.batches import publish, published

SECONDS_PER_DAY = 86_400
HEALTH_DDL = ("day date, model string, prompt_version string, calls bigint, failed bigint, unusable bigint, "
              "retries bigint, mean_latency_ms double, est_cost double")


def model_call_health(replies: DataFrame) -> DataFrame:
    """Calls per UTC day, model and prompt version; works on a table and on a stream."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("requested_at") / SECONDS_PER_DAY).cast("int"))
    calls = with_parsed_reply(replies.dropDuplicates(["reply_id"]).select(
        day.alias("day"), "model", "prompt_version", "attempt", "response", "latency_ms"))
    answered = F.col("response").isNotNull()
    return calls.groupBy("day", "model", "prompt_version").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(~answered).alias("failed"),
        F.count_if(answered & ~F.col("status").isin(*USABLE_STATUSES)).alias("unusable"),
        F.count_if(F.col("attempt") > 1).alias("retries"), F.avg("latency_ms").alias("mean_latency_ms")).withColumn(
        "est_cost", F.col("calls") * TOKENS_PER_ROW / F.lit(1000.0) * F.lit(PRICE_PER_1K_TOKENS))


def start_call_health_stream(replies: DataFrame, out_dir: str, checkpoint_dir: str,
                             available_now: bool = True) -> StreamingQuery:
    """Keep the health table below ``out_dir`` current from a stream of reply log rows."""
    def run(result: DataFrame, batch: int) -> None:
        # A shuffle, not a coalesce: that would take the state of all partitions into one task.
        publish(result.repartition(1), out_dir, "batch", batch)

    writer = (model_call_health(replies).writeStream.outputMode("complete").foreachBatch(run)
              .option("checkpointLocation", checkpoint_dir).queryName("model-call-health"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_call_health(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest completely written result; empty before the first batch."""
    batches = published(spark, out_dir, "batch")
    if not batches:
        return spark.createDataFrame([], HEALTH_DDL)
    return spark.read.schema(HEALTH_DDL).parquet(f"{out_dir}/batch={batches[-1]}")
