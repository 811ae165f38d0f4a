"""The reply cache: which requests already have a usable model reply.

A request is identified by ``(context, description, model, prompt_version)``.
The cache holds, per request, the newest usable reply (an object was
recovered); failed calls and unparseable replies never enter it.  All steps are
grouped aggregations with map-side partial aggregation, so a request asked very
often does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from catalog_enrich.functions.replies import is_usable, with_parsed_reply
from catalog_enrich.operators.cleaning import filter_category_contains

REQUEST_KEY = ["context", "description", "model", "prompt_version"]
CACHE_COLUMNS = REQUEST_KEY + ["reply_id", "response", "requested_at"]
MAX_ATTEMPTS = 3


def newest_replies(replies: DataFrame, counts: Column | None = None) -> DataFrame:
    """The newest row per request key, among the rows for which ``counts`` holds if it is given.

    The condition is looked at inside the aggregate: a filter on parsed replies would parse them several times.
    """
    age = F.struct("requested_at", "reply_id")
    best = F.max_by(F.struct("reply_id", "response", "requested_at"), age if counts is None else F.when(counts, age))
    newest = replies.groupBy(*REQUEST_KEY).agg(best.alias("r")).filter(F.col("r").isNotNull())
    return newest.select(*REQUEST_KEY, "r.reply_id", "r.response", "r.requested_at")


def cache_merge(model_replies: DataFrame) -> DataFrame:
    """Newest usable reply per request key (latest ``requested_at``, then highest ``reply_id``)."""
    parsed = with_parsed_reply(model_replies.select(*CACHE_COLUMNS))
    return newest_replies(parsed, is_usable(F.col("status"), F.col("response")))


def retry_until_parsed(model_replies: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Replay the retry loop: the first usable reply among a request's first attempts.

    Copies of a logged row tie in ``dense_rank`` and so count as one attempt.
    The rank filter is planned as a map-side partial group limit, so only a few
    rows per request and partition reach the shuffle.
    """
    order = Window.partitionBy(*REQUEST_KEY).orderBy("requested_at", "reply_id")
    ranked = (model_replies.select(*REQUEST_KEY, "reply_id", "requested_at", "response")
              .withColumn("attempt_no", F.dense_rank().over(order))
              .filter(F.col("attempt_no") <= max_attempts))
    parsed = with_parsed_reply(ranked)
    usable_at = F.when(is_usable(F.col("status"), F.col("response")), F.col("attempt_no"))
    agg = parsed.groupBy(*REQUEST_KEY).agg(
        F.min(usable_at).alias("first_usable"),
        F.max("attempt_no").alias("seen"),
        F.min_by("reply_id", usable_at).alias("usable_reply"))
    accepted = F.col("first_usable").isNotNull()
    return agg.select(
        *REQUEST_KEY,
        F.when(accepted, F.lit("accepted")).otherwise(F.lit("failure")).alias("outcome"),
        F.when(accepted, F.col("first_usable"))
         .otherwise(F.least(F.lit(max_attempts), F.col("seen"))).cast("int").alias("attempts_used"),
        F.when(accepted, F.col("usable_reply")).alias("reply_id"))


def latest_replies(model_replies: DataFrame, model: str, contexts: list[str] | None = None) -> DataFrame:
    """Per ``(context, description)`` of one model, the reply an extraction uses.

    That is the newest usable reply of any prompt version if there is one, else
    the newest reply of any outcome.  Returns the parsed reply columns.
    """
    rows = model_replies.filter(F.col("model") == model)
    if contexts is not None:
        rows = rows.filter(F.col("context").isin(*contexts))
    parsed = with_parsed_reply(rows.select("context", "description", "reply_id", "requested_at",
                                           "response", "error"))
    keep = ["reply_id", "status", "error", "species", "primal", "subprimal", "grade", "size",
            "size_uom", "brand", "raw_grade", "raw_size"]
    rank = F.struct(is_usable(F.col("status"), F.col("response")).alias("u"),
                    F.col("requested_at"), F.col("reply_id"))
    return (parsed.groupBy("context", "description")
            .agg(F.max_by(F.struct(*keep), rank).alias("r"))
            .select("context", "description",
                    *[F.col("r." + k).alias("reply_primal" if k == "primal" else k) for k in keep]))


def cache_lookup(inventory: DataFrame, cache: DataFrame, context: str = "Beef Chuck",
                 model: str = "compact-chat-1", prompt_version: str = "v1") -> DataFrame:
    """For the distinct descriptions of one category run: cached (hit) or to be sent (miss)."""
    requests = (filter_category_contains(inventory, context)
                .select(F.col("product_description").alias("description"))
                .where(F.col("description").isNotNull()).distinct())
    keys = (cache.filter((F.col("context") == context) & (F.col("model") == model)
                         & (F.col("prompt_version") == prompt_version))
            .select("description", "reply_id"))
    return (requests.join(keys, "description", "left")
            .select("description", F.col("reply_id").isNotNull().alias("hit"), "reply_id"))


def cache_stats(inventory: DataFrame, cache: DataFrame, context: str = "Beef Chuck",
                model: str = "compact-chat-1", prompt_version: str = "v1") -> DataFrame:
    """Rows, distinct requests, cache size, hits and reuse rates of one category run.

    Requests are counted per description first (partial aggregation), looked up
    in the cache, and folded together with the cache's row count in a single
    aggregate, so no step needs a cross product.
    """
    per_request = (filter_category_contains(inventory, context)
                   .where(F.col("product_description").isNotNull())
                   .groupBy(F.col("product_description").alias("description"))
                   .agg(F.count(F.lit(1)).alias("n")))
    keys = (cache.filter((F.col("context") == context) & (F.col("model") == model)
                         & (F.col("prompt_version") == prompt_version))
            .select("description", F.lit(True).alias("hit")))
    requests = (per_request.join(keys, "description", "left")
                .select("n", F.coalesce("hit", F.lit(False)).alias("hit"), F.lit(0).alias("c")))
    cached = cache.select(F.lit(0).cast("long").alias("n"), F.lit(False).alias("hit"),
                          F.lit(1).alias("c"))
    totals = requests.unionByName(cached).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.count_if(F.col("n") > 0).cast("long").alias("requests"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("cache_size"),
        F.count_if("hit").cast("long").alias("hits"))
    return totals.select(
        "rows", "requests", "cache_size", "hits",
        (F.col("requests") - F.col("hits")).alias("misses"),
        F.try_divide(F.col("rows") - F.col("requests"), F.col("rows")).cast("double").alias("reuse_rate"),
        F.try_divide(F.col("hits"), F.col("requests")).cast("double").alias("hit_rate"))
