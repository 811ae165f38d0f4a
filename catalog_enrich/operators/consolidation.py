"""One agreed record per product, and links between catalogs that share no codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_enrich.operators.cleaning import clean_inventory, merge_descriptions, trim_strings
from catalog_enrich.operators.rules import grade_rule_expr, size_rule_exprs
from catalog_enrich.operators.taxonomy import Vocabulary


def product_catalog(inventory: DataFrame, vocab: Vocabulary) -> DataFrame:
    """What all supplier files together say about each product code.

    Description and category are the code's most frequent ones, the first in
    code-point order of equally frequent ones; cut, grade and size are read from
    that description.  Values are counted before they meet at their code, so a code
    that holds a large share of all rows stays small.
    """
    values = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(column).alias("value")) for kind, column in
                       (("text", "product_description"), ("category", "category_description"),
                        ("file", "source_filename"))])
    counted = (clean_inventory(inventory).filter("product_code != ''")
               .select("product_code", "staged_at", F.explode(values).alias("said"))
               .groupBy("product_code", "said.kind", "said.value")
               .agg(F.count(F.lit(1)).alias("rows"), F.max("staged_at").alias("last")))

    def of(kind: str) -> Column:
        return (F.col("kind") == kind) & (F.col("value") != "")

    def most_frequent(kind: str) -> Column:
        return F.min(F.when(of(kind), F.struct(-F.col("rows"), "value")))["value"]

    text = F.col("product_description")
    size, unit = size_rule_exprs(text)
    return (counted.groupBy("product_code").agg(
        most_frequent("text").alias("product_description"), most_frequent("category").alias("category_description"),
        F.count_if(of("text")).alias("descriptions"),
        F.count_if((F.col("kind") == "file") & F.col("value").isNotNull()).alias("files"),
        F.sum(F.when(F.col("kind") == "file", F.col("rows"))).alias("rows"), F.max("last").alias("last_staged_at"))
        .withColumn("primal", F.coalesce(vocab.route_expr(F.col("category_description")), vocab.infer_primal_expr(text)))
        .select("product_code", "product_description", "category_description", "primal",
                vocab.subprimal_rule_expr(text, F.col("primal")).alias("subprimal"), grade_rule_expr(text).alias("grade"),
                size.alias("size"), unit.alias("size_uom"), "descriptions", "files", "rows", "last_staged_at"))


def _word_sets(texts: Column) -> Column:
    """Different words of a text, lower-cased and sorted."""
    words = F.regexp_extract_all(texts, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.array_sort(F.array_distinct(F.transform(words, F.lower)))


def similar_word_sets(left: DataFrame, right: DataFrame, percent: int = 60) -> DataFrame:
    """Pairs ``a``, ``b`` of the sorted word sets in ``words`` that share at least ``percent`` of their words.

    Two such sets must share one of their rarest words: of n words, the first
    n - ceil(n * percent / 100) + 1 from the rarest on.  So only sets that meet there are
    compared, and frequent words bring nothing together.  Where two sets meet tells how many words
    they can share at most, from there on, which rules out most pairs before their words are compared.
    """
    sides = left.select("words", F.lit("a").alias("side")).union(right.select("words", F.lit("b").alias("side")))
    words = sides.filter(F.size("words") > 0).distinct().select("side", "words", F.explode("words").alias("word"))
    rarity = words.groupBy("word").agg(F.count(F.lit(1)).alias("sets"))
    needed = F.ceil(F.size("by_rarity") * percent / 100).cast("int")
    rarest = (words.join(rarity, "word").groupBy("side", "words")
              .agg(F.array_sort(F.collect_list(F.struct("sets", "word")))["word"].alias("by_rarity"))
              .select("side", "by_rarity", F.posexplode(F.slice("by_rarity", F.lit(1), F.size("by_rarity") - needed + 1))
                      .alias("before", "word")))
    a = rarest.filter("side = 'a'").select("word", F.col("by_rarity").alias("a"), F.col("before").alias("before_a"))
    b = rarest.filter("side = 'b'").select("word", F.col("by_rarity").alias("b"), F.col("before").alias("before_b"))
    n_a, n_b = F.size("a"), F.size("b")
    common = F.array_intersect("a", "b")

    def enough(shared: Column) -> Column:
        return (100 + percent) * shared >= percent * (n_a + n_b)

    # Sets that meet at several words are a pair only at the rarest of them, the first one in common.
    return (a.join(b, "word").filter(enough(F.least(n_a - F.col("before_a"), n_b - F.col("before_b"))))
            .filter(enough(F.size(common))).filter(F.get(common, F.lit(0)) == F.col("word"))
            .select(F.sort_array("a").alias("a"), F.sort_array("b").alias("b"),
                    (F.size(common) / (n_a + n_b - F.size(common))).alias("similarity")))


def match_export_to_inventory(export: DataFrame, inventory: DataFrame, percent: int = 60) -> DataFrame:
    """The closest supplier descriptions of every description in the product master, by their words.

    Similarity is the share of words in both texts among the words in either.  A
    master description without a similar one is kept, with nulls.
    """
    master = (merge_descriptions(export).filter("product_description is not null")
              .select(F.col("product_description").alias("master_description")).distinct()
              .withColumn("words", _word_sets(F.col("master_description"))))
    supplier = (trim_strings(inventory.select("product_description", "product_code"))
                .filter("product_description is not null")
                .groupBy(F.col("product_description").alias("supplier_description"))
                .agg(F.count(F.lit(1)).alias("supplier_rows"), F.count_distinct("product_code").alias("supplier_codes"))
                .withColumn("words", _word_sets(F.col("supplier_description"))))
    closest = F.rank().over(Window.partitionBy("a").orderBy(F.desc("similarity")))
    # Outer white space holds no words, so the texts to compare need not be trimmed.
    texts = inventory.select("product_description").distinct().select(_word_sets(F.col("product_description")).alias("words"))
    pairs = similar_word_sets(master, texts, percent).withColumn("place", closest).filter("place = 1")
    matches = pairs.join(supplier, pairs["b"] == supplier["words"]).drop("words", "b", "place")
    none = F.lit(0).cast("long")
    return master.join(matches, master["words"] == matches["a"], "left").select(
        "master_description", "supplier_description", "similarity",
        F.coalesce("supplier_rows", none).alias("supplier_rows"), F.coalesce("supplier_codes", none).alias("supplier_codes"))
