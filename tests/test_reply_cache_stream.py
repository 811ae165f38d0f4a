"""The streamed reply cache equals the merged log, also after a crash or a replayed batch."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from catalog_enrich.operators.cache import cache_merge
from catalog_enrich.session import new_run_dir
from catalog_enrich.streaming.reply_cache_stream import add_batch, read_cache


def test_batches_in_any_order_with_a_crash(spark, odd):
    log = spark.read.parquet(f"{odd}/model_replies.parquet")
    cache = new_run_dir(spark, "test")
    assert read_cache(spark, cache).count() == 0
    for number in range(5):
        part = log.filter(F.pmod(F.xxhash64("reply_id"), F.lit(5)) == 4 - number)
        add_batch(part, cache, number, merge_every=2)
        if number in (2, 3):
            # A batch or a whole cache that was not finished is not read; the batch is then repeated.
            kind = "batch" if number == 2 else "whole"
            os.remove(f"{cache}/{kind}={number}/_SUCCESS")
            before = read_cache(spark, cache).count()
            add_batch(part, cache, number, merge_every=2)
            assert read_cache(spark, cache).count() > before > 0
    want = cache_merge(log)
    assert sorted(map(str, read_cache(spark, cache).collect())) == sorted(map(str, want.collect()))
