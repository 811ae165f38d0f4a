"""Exact duplicates by sorting contents.

Texts are equal when they are identical after deleting white space.  Sampled
splitters range-partition the rows by their content, each partition is sorted
externally so that equal texts become neighbours, and whole texts are compared.
Everything is built from DataFrame functions.

The splitters are sampled from the opening characters of the content, since
samples travel to the Spark driver and whole texts would not fit there.  Openings
shared by a large share of all rows are counted first: their rows are placed by a
digest of the whole content too, and a single text that is itself that frequent
is dealt out over several partitions.  Each such opening or text holds at least a
fixed share of the rows, so there are few of them at any size of the table, and
what is known about them is safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_enrich.llm.text_tasks import quoted

WHITE_SPACE = (" ", "\n", "\t", "\r", "\x0b", "\x0c")
#: Characters of the content that the splitters are sampled from.
HEAD_CHARS = 48
#: An opening or a text is frequent when it holds more than this share of an average partition's rows.
FREQUENT_SHARE = 0.25


def normalised(text: Column) -> Column:
    """The text without ASCII white space."""
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def _head(text: Column) -> Column:
    """The first characters that are not white space, without normalising the rest."""
    some = r"^(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]){%s" + f"{HEAD_CHARS}}}"
    near = F.regexp_extract(F.substring(text, 1, 8 * HEAD_CHARS), some % "", 0)
    return normalised(F.when(near != "", near).otherwise(F.regexp_extract(text, some % "0,", 0)))


def deduplicate_exact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      keep: list[str] | None = None) -> DataFrame:
    """Say for every row which row of its group of equal texts stays.

    Of equal texts the row with the most code points in the original text
    stays, then the one with the smallest id; a null id comes last.  Returns one
    row per input row: ``row`` (a struct of the ``keep`` columns, the id by
    default), ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the
    normalised text).  Null and empty texts count as equal.  Of rows that repeat
    both id and text one is kept.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col(quoted(text_col)).cast("string"), F.lit(""))
    rows = docs.select(F.struct(*[F.col(quoted(c)) for c in keep or [id_col]]).alias("row"),
                       F.col(quoted(id_col)).alias("id"), text.alias("text"))
    rows = rows.withColumn("head", _head(F.col("text"))).withColumns({
        "fewer": -F.char_length("text"), "no_id": F.col("id").isNull()})
    # Frequent texts are told apart by this alone, so it must not collide.
    digest = F.unhex(F.sha2(normalised(F.col("text")), 256))
    order = ["fewer", "no_id", "id"]

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = max(2, int(docs.count() * FREQUENT_SHARE / partitions))
    known = F.struct("digest", F.ceil(F.col("copies") / share).alias("piles"), "copies", "best")
    frequent = (rows.groupBy("head", digest.alias("digest"))
                .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct(*order)).alias("best"))
                .groupBy("head")
                .agg(F.sum("copies").alias("rows"),
                     F.collect_list(F.when(F.col("copies") > share, known)).alias("texts"))
                .filter(F.col("rows") > share).drop("rows"))

    placed = (rows.join(F.broadcast(frequent), "head", "left")
              .withColumn("digest", F.when(F.col("texts").isNotNull(), digest))
              .withColumn("known", F.get(F.filter("texts", lambda t: t["digest"] == F.col("digest")), F.lit(0)))
              .withColumn("pile", F.pmod(F.xxhash64("id"), F.col("known.piles")))
              .drop("texts")
              .repartitionByRange("head", "digest", "pile")
              .withColumn("content", normalised(F.col("text"))).drop("text"))
    equal = Window.partitionBy("head", "digest", "pile", "content")
    first = equal.orderBy(*order)
    every = first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (placed.withColumn("text_sha256", F.sha2("content", 256))
            .withColumn("place", F.row_number().over(first))
            .withColumn("best", F.first(F.struct(*order)).over(every))
            .withColumn("group_size", F.count(F.lit(1)).over(every))
            .withColumn("best", F.coalesce("known.best", "best"))
            .withColumn("group_size", F.coalesce("known.copies", "group_size"))
            .select("row", F.col("best.id").alias("keep_id"), "group_size",
                    ((F.col("place") == 1) & F.struct(*order).eqNullSafe(F.col("best"))).alias("kept"),
                    "text_sha256"))
