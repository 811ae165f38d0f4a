"""Connected components of a graph whose links do not fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_enrich.session import shared_dir


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them and the node itself.

    With ``larger_only`` the neighbours above the node move, otherwise those
    below it and the node.  The minimum is aggregated before it is joined back,
    so that a node with very many neighbours is never gathered in one place.
    """
    ends = links if not larger_only else links.select(F.col("b").alias("a"), F.col("a").alias("b")).union(links)
    least = ends.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    joined = ends.join(least, "a")
    if larger_only:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    return moved.filter("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes of ``links`` (``a``, ``b``).

    Alternates between linking larger and smaller neighbours to the smallest one
    until every node is linked to the smallest node of its component alone.
    Links are written to the checkpoint folder after each pass, so a lost
    executor costs one pass at most.  Nodes without links are left out.
    """
    shared_dir(links.sparkSession)
    state = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 40)))
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b")
    links = links.distinct().checkpoint()
    before = links.select(state).first()[0]
    while True:
        links = _to_smallest(_to_smallest(links, True), False).checkpoint()
        after = links.select(state).first()[0]
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
