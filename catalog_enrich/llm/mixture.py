"""Mixing sources to target weights by a low-discrepancy schedule.

A mix is a row of slots that each take one block of words from one source.  The slots
follow the van der Corput sequence: the r-th point of the unit interval belongs to the
slot whose binary digits are those of r reversed.  The sources' targets, laid end to end,
cut the interval into one stretch per source, so that any stretch of the mix holds every
source in nearly its share.

The documents of a source are shuffled, laid end to end and cut into blocks of equally
many words.  The source's first slot takes its first block, and so on; after the last
block comes the first again.  Everything is built from DataFrame functions, and neither
a source nor its slots are ever ranked in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_enrich.llm.text_tasks import quoted
from catalog_enrich.session import shared_dir

#: A source is shuffled into this many parts (as a power of two), each ordered on its own.
PART_BITS = 12
#: Blocks of a mix at least; beyond that, there are about as many as documents.
LEAST_BLOCKS = 1 << 16
#: Slots that are written out together.
SLOTS_AT_ONCE = 1 << 16


def _slots_before(point: Column, bound: Column, bits: Column) -> Column:
    """How many slots before that of ``point`` have a point below ``bound``.

    An earlier slot first differs from this one at a digit where this one has a 1.  In
    their points, the digits below that one (p) are the same, p is 0 and all above are free:
    they lie 2^(p+1) apart, from ``point mod 2^p`` on.
    """
    def count(total: Column, p: Column) -> Column:
        unit = F.call_function("shiftleft", F.lit(1).cast("long"), p)
        below = F.call_function("shiftright", bound - point % unit + 2 * unit - 1, p + 1)
        return total + F.when(point.bitwiseAND(unit) != 0, below).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), bits - 1), F.lit(0).cast("long"), count)


def _targets(sizes: DataFrame, weights: DataFrame, most_repeats: int) -> DataFrame:
    """Target, slots and stretch of every source; one row per source, so one task orders them.

    In order of the size allowed per weight, a source is full when an equal level for it and
    all later ones would exceed that size.  The level rises up to the first that is not full.
    """
    rows = sizes.join(weights, "key", "left").withColumn("weight", F.coalesce("weight", F.lit(0.0)))
    every, allowed = Window.partitionBy(), F.col("source_size") * most_repeats
    rest = Window.orderBy(F.try_divide(allowed, "weight").asc_nulls_last(), "key").rowsBetween(
        Window.currentRow, Window.unboundedFollowing)
    earlier = rest.rowsBetween(Window.unboundedPreceding, -1)
    level = F.try_divide(F.sum("source_size").over(every) - F.coalesce(F.sum(allowed).over(earlier), F.lit(0)),
                         F.sum("weight").over(rest))
    rows = rows.withColumn("level", level).withColumn(
        "target", F.least(allowed.cast("double"), F.coalesce(F.max("level").over(every), F.lit(0.0)) * F.col("weight")))
    rows = rows.withColumn("words", F.round("target").cast("long")).withColumn("block", F.ceil(F.greatest(
        F.lit(1), F.sum("words").over(every) / F.greatest(F.lit(LEAST_BLOCKS), F.sum("documents").over(every)))))
    rows = rows.withColumn("slots", F.ceil(F.col("words") / F.col("block")))
    until = F.sum("slots").over(Window.orderBy("key"))
    bits = F.length(F.bin(F.sum("slots").over(every)))
    return rows.select("key", "source_size", "target", "words", "block", "slots", (until - F.col("slots")).alias("low"),
                       until.alias("high"), bits.alias("bits"))


def _schedule(targets: DataFrame) -> DataFrame:
    """Every slot of the mix: its place, its source and its rank among the source's slots."""
    runs = targets.filter("slots > 0").select(
        "key", "low", "high", "bits", F.explode(F.sequence("low", F.col("high") - 1, F.lit(SLOTS_AT_ONCE))).alias("run"))
    # A fixed number of partitions: these few rows stand for many, which Spark can't know when it merges small ones.
    spread = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = runs.repartition(spread, "run").withColumn("point", F.explode(F.sequence(
        "run", F.least(F.col("run") + SLOTS_AT_ONCE, "high") - 1)))
    point, bits = F.col("point"), F.col("bits")
    slot = F.conv(F.reverse(F.lpad(F.bin(point), bits, F.lit("0"))), 2, 10).cast("long")
    rank = _slots_before(point, F.col("high"), bits) - _slots_before(point, F.col("low"), bits)
    return points.select("key", rank.alias("rank"), slot.alias("slot"))


def mix_sources(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text", most_repeats: int = 3, seed: int = 0) -> DataFrame:
    """Which words of which document every slot of the mix takes.

    ``weights`` has ``source`` and ``weight``.  The mix has as many words as all documents, shared
    out by weight.  A source gives at most ``most_repeats`` times its words; what is above that is
    shared among the others by weight.  A source without weight gives nothing.  Null is a source
    like any other.  Words are runs of anything but ASCII white space; a null text has none.

    Returns ``id``, ``size`` (words of the document), ``source_size``, ``target`` (words of its source
    in the mix), ``slot`` (order by it for the mix), ``start`` (first word taken, from 0) and ``words``.
    A document is in as many rows as blocks that take from it; one that gives nothing has a single row
    with null ``slot`` and 0 ``words``.  No document is taken more often than ``most_repeats``.  Rows
    that repeat an id are documents of their own.  The same input and seed give the same mix.  An empty
    table gives an empty result.
    """
    shared_dir(docs.sparkSession)

    def key(source: Column) -> Column:
        return F.when(source.isNull(), F.lit("~")).otherwise(F.concat(F.lit("="), source.cast("string")))

    text = F.coalesce(F.col(quoted(text_col)).cast("string"), F.lit(""))
    draw = F.xxhash64(F.lit(seed), F.col(quoted(id_col)))
    # Texts are read once; what follows needs only their sizes.
    sized = docs.select(F.col(quoted(id_col)).alias("id"), key(F.col(quoted(source_col))).alias("key"),
                        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size"),
                        draw.alias("draw"), F.shiftrightunsigned(draw, 64 - PART_BITS).alias("part")).checkpoint()
    parts = sized.groupBy("key", "part").agg(F.sum("size").alias("part_size"), F.count(F.lit(1)).alias("documents"))
    sizes = parts.groupBy("key").agg(F.sum("part_size").alias("source_size"), F.sum("documents").alias("documents"))
    weights = weights.groupBy(key(F.col("source")).alias("key")).agg(F.sum("weight").cast("double").alias("weight"))
    targets = _targets(sizes, weights, most_repeats).checkpoint()

    in_source = Window.partitionBy("key").orderBy("part")
    starts = parts.select("key", "part", (F.sum("part_size").over(in_source) - F.col("part_size")).alias("part_start"))
    in_part = Window.partitionBy("key", "part").orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    laid = (sized.withColumn("place", F.sum("size").over(in_part) - F.col("size"))
            .join(starts.join(targets.drop("slots", "low", "high", "bits"), "key"), ["key", "part"])
            .withColumn("place", F.col("place") + F.col("part_start")))

    size, block, words = F.col("size"), F.col("block"), F.col("words")

    def pieces(turn: Column) -> Column:
        """The blocks of one reading of the document, as far as the source is taken."""
        begin = turn * F.col("source_size") + F.col("place")
        end = F.least(begin + size, words)
        return F.when(begin < end, F.transform(
            F.sequence(F.floor(begin / block), F.floor((end - 1) / block)),
            lambda rank: F.struct(rank.alias("rank"), (F.greatest(rank * block, begin) - begin).alias("start"),
                                  (F.least((rank + 1) * block, end) - F.greatest(rank * block, begin)).alias("words")))
        ).otherwise(F.array())

    taken = laid.select("id", "key", "size", "source_size", "target", F.explode_outer(F.flatten(F.transform(
        F.sequence(F.lit(0).cast("long"), F.lit(most_repeats - 1).cast("long")), pieces))).alias("piece"))
    return (taken.select("id", "key", "size", "source_size", "target", "piece.*")
            .join(_schedule(targets).hint("merge"), ["key", "rank"], "left")
            .select("id", "size", "source_size", "target", "slot", "start", F.coalesce("words", F.lit(0)).alias("words")))
