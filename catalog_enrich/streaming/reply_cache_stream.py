"""Keeping the reply cache current from the stream of logged model replies.

Each micro-batch appends its usable replies, the newest per request, in a folder of
its own; every so often a batch writes the whole cache instead.  Readers take the last
whole cache and what came after it.  Nothing is ever changed in place, so a crash at any
point loses nothing, and the merge is idempotent: a batch replayed after a restart, a
reply logged twice or one that arrives late leaves the same cache as the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from catalog_enrich.operators.cache import CACHE_COLUMNS, cache_merge, newest_replies
from catalog_enrich.streaming.batches import publish, published

#: Batches between two whole caches.
MERGE_EVERY = 50
CACHE_DDL = ("context string, description string, model string, prompt_version string, "
             "reply_id bigint, response string, requested_at timestamp")


def add_batch(replies: DataFrame, cache_path: str, batch: int, merge_every: int = MERGE_EVERY) -> None:
    """Add one batch of logged replies to the cache."""
    new = cache_merge(replies.select(*CACHE_COLUMNS))
    if batch % merge_every == merge_every - 1:
        earlier = read_cache(replies.sparkSession, cache_path, before=batch)
        publish(newest_replies(earlier.unionByName(new)), cache_path, "whole", batch)
    else:
        publish(new, cache_path, "batch", batch)


def start_reply_cache_stream(replies: DataFrame, cache_path: str, checkpoint_dir: str,
                             available_now: bool = True, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Start the cache stream over ``replies`` (a streaming DataFrame of reply log rows)."""
    def run(batch: DataFrame, number: int) -> None:
        add_batch(batch, cache_path, number, merge_every)

    writer = (replies.writeStream.foreachBatch(run)
              .option("checkpointLocation", checkpoint_dir).queryName("reply-cache"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_cache(spark: SparkSession, cache_path: str, before: int | None = None) -> DataFrame:
    """The newest usable reply per request, of all batches or those ``before`` one."""
    def numbers(kind: str) -> list[int]:
        return [n for n in published(spark, cache_path, kind) if before is None or n < before]

    whole = numbers("whole")[-1:]
    parts = [f"{cache_path}/whole={n}" for n in whole]
    parts += [f"{cache_path}/batch={n}" for n in numbers("batch") if not whole or n > whole[0]]
    if not parts:
        return spark.createDataFrame([], CACHE_DDL)
    return newest_replies(spark.read.schema(CACHE_DDL).parquet(*parts))
