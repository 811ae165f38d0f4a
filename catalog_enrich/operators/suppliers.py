"""Comparisons between supplier files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_enrich.functions.text import contains_ci, trim_ws
from catalog_enrich.operators.cleaning import clean_inventory
from catalog_enrich.operators.rules import UNCATEGORIZED, category_expr, grade_rule_expr, size_rule_exprs
from catalog_enrich.operators.taxonomy import Vocabulary


def supplier_category_drift(inventory: DataFrame) -> DataFrame:
    """Per supplier file, how often its category disagrees with what the description says.

    Rows are compared when they have a category text and the keyword rules find a
    category in the description; they agree when the supplier's category contains it.
    """
    said, found = F.col("category_description"), F.col("found")
    compared = F.coalesce(trim_ws(said) != "", F.lit(False)) & (found != UNCATEGORIZED)
    rows = inventory.select("source_filename", "category_description",
                            category_expr(F.col("product_description")).alias("found"))
    return (rows.groupBy("source_filename").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(compared).alias("compared"),
        F.count_if(compared & ~contains_ci(said, found)).alias("disagreeing"))
        .withColumn("share", F.try_divide("disagreeing", "compared")))


def supplier_price_comparison(inventory: DataFrame, vocab: Vocabulary) -> DataFrame:
    """What each supplier file charges for the same pack, and how far above the cheapest file.

    A pack is a cut, grade, size and unit, all found in the description by text
    rules; the cost of a file is the median of its offers.
    """
    text, pack = F.col("product_description"), ["subprimal", "grade", "size", "size_uom"]
    size, unit = size_rule_exprs(text)
    cost = F.col("unit_cost")
    offers = (clean_inventory(inventory).filter((cost > 0) & ~F.isnan(cost) & (cost < float("inf")))
              .withColumn("primal", vocab.route_expr(F.col("category_description")))
              .filter("primal is not null")
              .select("source_filename", "unit_cost", size.alias("size"), unit.alias("size_uom"), grade_rule_expr(text).alias("grade"),
                      vocab.subprimal_rule_expr(text, F.col("primal")).alias("subprimal"))
              .dropna(subset=pack))
    files = offers.groupBy(*pack, "source_filename").agg(
        F.count(F.lit(1)).alias("offers"), F.median("unit_cost").alias("median_cost"))
    same = Window.partitionBy(*pack)
    return files.select(*pack, "source_filename", "offers", "median_cost",
                        F.count(F.lit(1)).over(same).alias("files"),
                        (F.col("median_cost") / F.min("median_cost").over(same) - 1).alias("premium"))
