"""Model request messages built from the vocabulary.

Prompts are assembled with column expressions: the vocabulary part is fixed
for a run and only the description varies per request, so requests for equal
descriptions are byte-identical and cache keys stay stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_enrich.functions.replies import REPLY_FIELDS
from catalog_enrich.operators.cleaning import filter_category_contains
from catalog_enrich.operators.taxonomy import cut_taxonomy

# Short forms suppliers use, given to the model as reading hints.
ABBREVIATION_HINTS = [
    ("BF", "beef"), ("CH", "choice"), ("PR", "prime"), ("SEL", "select"), ("NR", "no roll"),
    ("BI", "bone-in"), ("BNLS", "boneless"), ("FZ", "frozen"), ("#", "pounds"), ("PC", "piece"),
]


def prompt_frame(context: str, cuts: list[str], grades: list[str]) -> tuple[str, str]:
    """The fixed text before and after the description in a request message."""
    hints = "; ".join(f"{a} = {b}" for a, b in ABBREVIATION_HINTS)
    keys = ", ".join(REPLY_FIELDS)
    before = (
        f"You label supplier product lines for the category '{context}'.\n"
        f"Allowed cuts (subprimal): {', '.join(cuts) if cuts else 'none listed'}.\n"
        f"Allowed grades: {', '.join(grades) if grades else 'none listed'}.\n"
        f"Common abbreviations: {hints}.\n"
        f"Answer with one JSON object with exactly these keys: {keys}. "
        "Use null for anything the text does not state; size is a number.\n"
        "Product description: ")
    after = "\n"
    return before, after


def build_prompts(inventory: DataFrame, vocab, context: str = "Beef Chuck",
                  primal: str = "Chuck") -> DataFrame:
    """One request message per distinct non-null description of the category's rows."""
    before, after = prompt_frame(context, vocab.cut_names(primal), [g.name for g in vocab.grades])
    descs = (filter_category_contains(inventory, context)
             .select(F.col("product_description").alias("description"))
             .where(F.col("description").isNotNull()).distinct())
    return descs.select("description",
                        F.concat(F.lit(before), F.col("description"), F.lit(after)).alias("prompt"))


def build_fewshot_prompts(taxonomy_rows: DataFrame) -> DataFrame:
    """Per primal: cuts in order, sorted terms, example cuts and a system message."""
    cuts = cut_taxonomy(taxonomy_rows)
    per = cuts.groupBy("primal").agg(
        F.array_sort(F.collect_list(F.struct("cut_ord", "cut"))).alias("_ordered"),
        F.flatten(F.collect_list(F.array_union(F.array("cut"), F.col("synonyms")))).alias("_terms"))
    cut_list = F.transform(F.col("_ordered"), lambda s: s["cut"])
    terms = F.array_sort(F.filter(F.array_distinct(F.col("_terms")), lambda t: t != F.lit("")))
    examples = F.when(F.size(F.col("cuts")) > 0, F.slice(F.col("cuts"), 1, 3)).otherwise(
        F.array(F.lit("Unknown")))
    system = F.concat(
        F.lit("You extract attributes of beef "), F.col("primal"),
        F.lit(" products from supplier descriptions.\nKnown cuts, in order: "),
        F.array_join(F.col("cuts"), ", "),
        F.lit(".\nTerms that name them: "), F.array_join(F.col("terms"), ", "),
        F.lit(".\nReply with one JSON object with keys "), F.lit(", ".join(REPLY_FIELDS)),
        F.lit("; use null when unknown."))
    return (per.select("primal", cut_list.alias("cuts"), terms.alias("terms"))
            .withColumn("example_cuts", examples)
            .withColumn("system_prompt", system))


def build_fewshot_user_prompts(requests: DataFrame, fewshot: DataFrame) -> DataFrame:
    """User messages for ``(primal, description)`` requests: one example reply per example cut.

    ``fewshot`` is the output of :func:`build_fewshot_prompts` (one row per
    primal, so the join is against a table the size of the workbook).
    """
    def example(cut):
        return F.format_string(
            '{"species": "beef", "primal": "%s", "subprimal": "%s", "grade": null, '
            '"size": null, "size_uom": null, "brand": null}', F.col("primal"), cut)

    examples = F.array_join(F.transform(F.col("example_cuts"), example), "\n")
    user = F.concat(F.lit("Examples for "), F.col("primal"), F.lit(":\n"), examples,
                    F.lit("\nDescription: "), F.col("description"))
    return (requests.join(F.broadcast(fewshot.select("primal", "example_cuts", "system_prompt")),
                          "primal", "left")
            .withColumn("user_prompt", user))
