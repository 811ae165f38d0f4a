"""Summary tables over staged and scored rows.

All reports are grouped aggregations (partially aggregated before the shuffle)
or top-k windows whose ``rank <= k`` filter is planned as a map-side partial
group limit, so a category holding a third of all rows never lands in a single
task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TOKENS_PER_ROW = 100
PRICE_PER_1K_TOKENS = 0.03
LOW_CONFIDENCE = 0.5


def cut_grade_summary(scored: DataFrame) -> DataFrame:
    """Rows, mean confidence, review and flagged counts per (cut, grade); nulls form their own group."""
    from catalog_enrich.operators.cleaning import quality_status
    status = quality_status(F.col("needs_review"), F.col("confidence"))
    return scored.groupBy("subprimal", "grade").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("confidence").alias("mean_confidence"),
        F.count_if(F.col("needs_review")).cast("long").alias("review_rows"),
        F.count_if(status == "flagged").cast("long").alias("flagged_rows"))


def category_counts(inventory: DataFrame) -> DataFrame:
    """Distinct non-null categories, as written, with their row counts."""
    return (inventory.where(F.col("category_description").isNotNull())
            .groupBy("category_description").agg(F.count(F.lit(1)).alias("rows")))


def summary_stats(run_rows: DataFrame) -> DataFrame:
    """Total, clean, flagged, mean confidence, mean size and bone-in count; zeros on empty input."""
    return run_rows.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("status") == "clean").cast("long").alias("clean_rows"),
        F.count_if(F.col("status") == "flagged").cast("long").alias("flagged_rows"),
        F.coalesce(F.avg("confidence"), F.lit(0.0)).alias("mean_confidence"),
        F.coalesce(F.avg("size"), F.lit(0.0)).alias("mean_size"),
        F.count_if(F.col("bone_in")).cast("long").alias("bone_in_rows"))


def _attributes_long(run_rows: DataFrame, attributes: list[str]) -> DataFrame:
    return run_rows.select("category", F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value"))
        for a in attributes])).alias("_a")).select("category", "_a.attribute", "_a.value")


def attribute_breakdown(run_rows: DataFrame,
                        attributes: tuple[str, ...] = ("subprimal", "grade", "size_uom", "brand")
                        ) -> DataFrame:
    """Per category and attribute: each non-null value's count and share of all the category's rows."""
    totals = run_rows.groupBy("category").agg(F.count(F.lit(1)).alias("_total"))
    counts = (_attributes_long(run_rows, list(attributes)).where(F.col("value").isNotNull())
              .groupBy("category", "attribute", "value").agg(F.count(F.lit(1)).alias("count")))
    return (counts.join(totals, "category")
            .select("category", "attribute", "value", "count",
                    (F.lit(100.0) * F.col("count") / F.col("_total")).alias("percent")))


def run_summary(run_rows: DataFrame) -> DataFrame:
    """Per category and overall (category null): counts, review rate, mean confidence, bone-in share.

    The overall row is folded from the per-category partial sums, so the input
    is aggregated once and the overall row exists even for an empty run.
    """
    per = run_rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("status") == "clean").cast("long").alias("clean_rows"),
        F.count_if(F.col("status") == "flagged").cast("long").alias("flagged_rows"),
        F.sum("confidence").alias("_conf_sum"),
        F.count("confidence").alias("_conf_n"),
        F.count_if(F.col("bone_in")).cast("long").alias("_bone"))
    overall = per.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("clean_rows"), F.lit(0)).cast("long").alias("clean_rows"),
        F.coalesce(F.sum("flagged_rows"), F.lit(0)).cast("long").alias("flagged_rows"),
        F.sum("_conf_sum").alias("_conf_sum"),
        F.coalesce(F.sum("_conf_n"), F.lit(0)).cast("long").alias("_conf_n"),
        F.coalesce(F.sum("_bone"), F.lit(0)).cast("long").alias("_bone"),
    ).select(F.lit(None).cast("string").alias("category"), "*")
    both = per.unionByName(overall)
    return both.select(
        "category", "rows", "clean_rows", "flagged_rows",
        F.try_divide(F.col("flagged_rows"), F.col("rows")).cast("double").alias("review_rate"),
        F.try_divide(F.col("_conf_sum"), F.col("_conf_n")).cast("double").alias("mean_confidence"),
        F.try_divide(F.col("_bone"), F.col("rows")).cast("double").alias("bone_in_share"))


def estimate_cost(selected_rows: DataFrame, price_per_1k: float = PRICE_PER_1K_TOKENS,
                  tokens_per_row: int = TOKENS_PER_ROW) -> DataFrame:
    """Rows that would be sent, tokens at a fixed count per row, and the cost at a price per 1k."""
    return selected_rows.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", (F.col("rows") * tokens_per_row).cast("long").alias("tokens"),
        (F.col("rows") * tokens_per_row / F.lit(1000.0) * F.lit(price_per_1k)).alias("cost"))


def top_values(run_rows: DataFrame, ks: dict[str, int] | None = None) -> DataFrame:
    """Most frequent values per category and attribute, ranked by count then value."""
    ks = ks or {"brand": 10, "subprimal": 5, "grade": 3}
    counts = (_attributes_long(run_rows, list(ks)).where(F.col("value").isNotNull())
              .groupBy("category", "attribute", "value").agg(F.count(F.lit(1)).alias("count")))
    w = Window.partitionBy("category", "attribute").orderBy(F.desc("count"), F.asc("value"))
    k_col = F.create_map(*[x for a, k in ks.items() for x in (F.lit(a), F.lit(k))])
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= max(ks.values()))
    return (ranked.filter(F.col("rank") <= F.element_at(k_col, F.col("attribute")))
            .select("category", "attribute", F.col("rank").cast("int").alias("rank"), "value", "count"))


def low_confidence_samples(run_rows: DataFrame, n: int = 3, width: int = 60) -> DataFrame:
    """Per category: rows under 0.5 confidence, and the first ``n`` of them with shortened text."""
    low = run_rows.filter(F.col("confidence") < LOW_CONFIDENCE)
    counts = low.groupBy("category").agg(F.count(F.lit(1)).alias("low_count"))
    w = Window.partitionBy("category").orderBy("source_filename", "row_number", "product_code")
    first = low.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    d = F.col("product_description")
    snippet = F.when(F.length(d) > width, F.concat(F.substring(d, 1, width), F.lit("..."))).otherwise(d)
    return (first.join(counts, "category")
            .select("category", "low_count", F.col("rank").cast("int").alias("rank"),
                    "source_filename", "row_number", snippet.alias("snippet")))


def review_reasons(rows: DataFrame) -> DataFrame:
    """Every check a flagged row failed, one row per reason; other rows give none.

    The ``status`` is looked at where the reasons are listed.  Spark moves a filter on it below
    the columns it is computed from, and so would score every row once more to evaluate it.
    """
    fail = F.col("failure")
    reasons = F.array(
        F.when(fail, F.lit("failure")),
        F.when(~fail & F.col("cut_invalid"), F.lit("unknown_cut")),
        F.when(~fail & F.col("grade_invalid"), F.lit("unknown_grade")),
        F.when(~fail & F.col("unit_invalid"), F.lit("bad_unit")),
        F.when(~fail & (F.col("points") < 60), F.lit("low_score")),
        F.when(F.col("confidence") < LOW_CONFIDENCE, F.lit("low_confidence")))
    of_flagged = F.when(F.col("status") == "flagged", F.array_compact(reasons))
    return rows.select("source_filename", "row_number", F.explode(of_flagged).alias("reason"))


def size_text(size) -> F.Column:
    """Shortest decimal text of a size without a trailing ``.0`` (10.0 -> 10, 2.5 -> 2.5)."""
    text = size.cast("string")
    # Large and small numbers are written with an exponent; as decimals they are not.
    plain = F.regexp_replace(size.try_cast("decimal(38,16)").cast("string"), r"\.?0+$", "")
    return F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(F.regexp_replace(text, r"\.0$", ""))


def product_family(run_rows: DataFrame) -> DataFrame:
    """Category, cut, grade and size text run together; a null part is empty."""
    fam = F.concat_ws("", F.col("category_description"), F.col("subprimal"), F.col("grade"),
                      size_text(F.col("size")))
    return run_rows.select("source_filename", "row_number", fam.alias("product_family"))


def family_supplier_overlap(families: DataFrame) -> DataFrame:
    """Per product family: distinct supplier files and rows carrying it."""
    return families.groupBy("product_family").agg(
        F.count_distinct("source_filename").alias("files"), F.count(F.lit(1)).alias("rows"))


def supplier_file_summary(inventory: DataFrame, run_rows: DataFrame) -> DataFrame:
    """Per supplier file: rows, distinct codes, missing categories, flagged rows and mean confidence."""
    staged = inventory.groupBy("source_filename").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("product_code").alias("distinct_codes"),
        F.count_if(F.col("category_description").isNull()).cast("long").alias("null_categories"))
    run = run_rows.groupBy("source_filename").agg(
        F.count_if(F.col("status") == "flagged").cast("long").alias("flagged_rows"),
        F.avg("confidence").alias("mean_confidence"))
    return (staged.join(run, "source_filename", "left")
            .select("source_filename", "rows", "distinct_codes", "null_categories",
                    F.coalesce("flagged_rows", F.lit(0)).cast("long").alias("flagged_rows"),
                    "mean_confidence"))


def exact_match_flag(inventory: DataFrame) -> DataFrame:
    """Flag rows whose description is shared, exactly, with at least one other row.

    Counting per description is a partial aggregate and the join back is a plain
    equi-join (AQE splits a hot description), instead of a window that would put
    every copy of a frequent description into one task.
    """
    counts = (inventory.where(F.col("product_description").isNotNull())
              .groupBy("product_description").agg(F.count(F.lit(1)).alias("_n")))
    return (inventory.select("source_filename", "row_number", "product_description")
            .join(counts, "product_description", "left")
            .select("source_filename", "row_number", "product_description",
                    F.coalesce(F.col("_n") > 1, F.lit(False)).alias("exact_match")))


def first_n_per_category(inventory: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of each category in row-key order (a trial-run sample)."""
    w = Window.partitionBy("category_description").orderBy(
        F.asc_nulls_first("source_filename"), F.asc_nulls_first("row_number"),
        F.asc_nulls_first("staged_at"), F.asc_nulls_first("product_code"),
        F.asc_nulls_first("product_description"))
    return (inventory.where(F.col("category_description").isNotNull())
            .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("category_description", F.col("rank").cast("int").alias("rank"),
                    "source_filename", "row_number", "product_description"))


def estimate_model_calls(inventory: DataFrame, rsd: float = 0.01,
                         price_per_1k: float = PRICE_PER_1K_TOKENS,
                         tokens_per_row: int = TOKENS_PER_ROW) -> DataFrame:
    """Approximate distinct requests per category (HyperLogLog++, ``rsd`` relative deviation).

    One aggregation with mergeable sketches: no shuffle of distinct descriptions.
    """
    est = (inventory.where(F.col("category_description").isNotNull())
           .groupBy("category_description")
           .agg(F.approx_count_distinct("product_description", rsd).cast("double").alias("est_requests")))
    return est.select("category_description", "est_requests",
                      (F.col("est_requests") * tokens_per_row / F.lit(1000.0) * F.lit(price_per_1k))
                      .alias("est_cost"))


def heavy_hitter_descriptions(inventory: DataFrame, share: float = 0.01) -> DataFrame:
    """Descriptions held by at least ``share`` of all rows, with their counts.

    Counts are exact: a grouped count, partially aggregated before the shuffle,
    filtered against the total row count.
    """
    counts = (inventory.where(F.col("product_description").isNotNull())
              .groupBy("product_description").agg(F.count(F.lit(1)).alias("n")))
    # The row total is a scalar subquery: computed once, no join.
    total = inventory.agg(F.count(F.lit(1))).scalar()
    return (counts.filter(F.col("n") >= F.lit(share) * total)
            .select("product_description", F.col("n").cast("double").alias("est_count")))


def code_description_conflicts(inventory: DataFrame) -> DataFrame:
    """Product codes carrying more than one distinct (trimmed) description.

    Counting distinct descriptions per code is planned as a two-level
    aggregation keyed first by (code, description), so a code holding a large
    share of all rows is pre-aggregated on every map task.
    """
    from catalog_enrich.functions.text import trim_ws
    code, desc = trim_ws(F.col("product_code")), trim_ws(F.col("product_description"))
    rows = inventory.select(code.alias("product_code"), desc.alias("description"), "source_filename")
    rows = rows.where(F.col("product_code").isNotNull() & (F.col("product_code") != "")
                      & F.col("description").isNotNull() & (F.col("description") != ""))
    per = rows.groupBy("product_code").agg(
        F.count_distinct("description").alias("descriptions"),
        F.count_distinct("source_filename").alias("files"),
        F.count(F.lit(1)).alias("rows"))
    return per.where(F.col("descriptions") > 1)


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what some of the reports return; the test suite compares the jobs with it.
CATEGORY_COUNTS_SQL = """
SELECT category_description, count(*) AS rows
FROM inventory WHERE category_description IS NOT NULL
GROUP BY category_description
"""

EXACT_MATCH_FLAG_SQL = """
SELECT i.source_filename, i.row_number, i.product_description,
       coalesce(c.n > 1, false) AS exact_match
FROM inventory i
LEFT JOIN (SELECT product_description, count(*) AS n FROM inventory
           WHERE product_description IS NOT NULL GROUP BY product_description) c
  ON i.product_description = c.product_description
"""

FIRST_N_PER_CATEGORY_SQL = """
SELECT category_description, CAST(rk AS INTEGER) AS rank, source_filename, row_number,
       product_description
FROM (SELECT *, row_number() OVER (
        PARTITION BY category_description
        ORDER BY source_filename NULLS FIRST, row_number NULLS FIRST, staged_at NULLS FIRST,
                 product_code NULLS FIRST, product_description NULLS FIRST) AS rk
      FROM inventory WHERE category_description IS NOT NULL)
WHERE rk <= 10
"""

ESTIMATE_COST_SQL = """
SELECT count(*) AS rows, count(*) * 100 AS tokens, count(*) * 100 / 1000.0 * 0.03 AS cost
FROM inventory WHERE contains(lower(category_description), 'beef chuck')
"""

CODE_DESCRIPTION_CONFLICTS_SQL = """
SELECT product_code, count(DISTINCT description) AS descriptions,
       count(DISTINCT source_filename) AS files, count(*) AS rows
FROM (SELECT regexp_replace(product_code, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') AS product_code,
             regexp_replace(product_description, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') AS description,
             source_filename
      FROM inventory)
WHERE product_code IS NOT NULL AND product_code <> '' AND description IS NOT NULL AND description <> ''
GROUP BY product_code
HAVING count(DISTINCT description) > 1
"""


def _rows_sql(categories: list[str], select: str, selection: str = "contains") -> str:
    from catalog_enrich.operators.extraction import hybrid_rows_sql
    return hybrid_rows_sql(categories, selection) + select


_THREE = ["Beef Chuck", "Beef Loin", "Beef Rib"]

# Reference SQL (DuckDB dialect) for the reports built on run rows.
SUMMARY_STATS_SQL = _rows_sql(["Beef Chuck"], """
SELECT count(*) AS total_rows, count(*) FILTER (WHERE status = 'clean') AS clean_rows,
       count(*) FILTER (WHERE status = 'flagged') AS flagged_rows,
       coalesce(avg(confidence), 0.0) AS mean_confidence, coalesce(avg(size), 0.0) AS mean_size,
       count(*) FILTER (WHERE bone_in) AS bone_in_rows
FROM runrows""")

RUN_SUMMARY_SQL = _rows_sql(_THREE, """
SELECT category, count(*) AS rows, count(*) FILTER (WHERE status = 'clean') AS clean_rows,
       count(*) FILTER (WHERE status = 'flagged') AS flagged_rows,
       CAST(count(*) FILTER (WHERE status = 'flagged') AS DOUBLE) / nullif(count(*), 0) AS review_rate,
       avg(confidence) AS mean_confidence,
       CAST(count(*) FILTER (WHERE bone_in) AS DOUBLE) / nullif(count(*), 0) AS bone_in_share
FROM runrows GROUP BY GROUPING SETS ((category), ())""")

_LONG = """
, long AS (
  SELECT category, 'subprimal' AS attribute, subprimal AS value FROM runrows
  UNION ALL SELECT category, 'grade', grade FROM runrows
  UNION ALL SELECT category, 'size_uom', size_uom FROM runrows
  UNION ALL SELECT category, 'brand', brand FROM runrows)
"""

ATTRIBUTE_BREAKDOWN_SQL = _rows_sql(_THREE, _LONG + """
SELECT l.category, l.attribute, l.value, count(*) AS count,
       100.0 * count(*) / any_value(t.total) AS percent
FROM long l JOIN (SELECT category, count(*) AS total FROM runrows GROUP BY category) t
  ON l.category = t.category
WHERE l.value IS NOT NULL
GROUP BY l.category, l.attribute, l.value""")

TOP_VALUES_SQL = _rows_sql(_THREE, _LONG + """
, counted AS (SELECT category, attribute, value, count(*) AS count FROM long
              WHERE value IS NOT NULL AND attribute IN ('brand', 'subprimal', 'grade')
              GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY category, attribute
                                        ORDER BY count DESC, value ASC) AS rk FROM counted)
SELECT category, attribute, CAST(rk AS INTEGER) AS rank, value, count FROM ranked
WHERE rk <= CASE attribute WHEN 'brand' THEN 10 WHEN 'subprimal' THEN 5 ELSE 3 END""")

LOW_CONFIDENCE_SAMPLES_SQL = _rows_sql(_THREE, """
, low AS (SELECT * FROM runrows WHERE confidence < 0.5),
counts AS (SELECT category, count(*) AS low_count FROM low GROUP BY category),
ranked AS (SELECT *, row_number() OVER (PARTITION BY category
                                        ORDER BY source_filename, row_number, product_code) AS rk
           FROM low)
SELECT r.category, c.low_count, CAST(r.rk AS INTEGER) AS rank, r.source_filename, r.row_number,
       CASE WHEN length(r.product_description) > 60 THEN substr(r.product_description, 1, 60) || '...'
            ELSE r.product_description END AS snippet
FROM ranked r JOIN counts c ON r.category = c.category
WHERE r.rk <= 3""")

_FAMILY = """
, fam AS (
  SELECT source_filename, row_number,
         coalesce(category_description, '') || coalesce(subprimal, '') || coalesce(grade, '')
         || coalesce(regexp_replace(CAST(size AS VARCHAR), '\\.0$', ''), '') AS product_family
  FROM runrows)
"""

PRODUCT_FAMILY_SQL = _rows_sql(["Beef Chuck"], _FAMILY + "SELECT * FROM fam")

FAMILY_SUPPLIER_OVERLAP_SQL = _rows_sql(["Beef Chuck"], _FAMILY + """
SELECT product_family, count(DISTINCT source_filename) AS files, count(*) AS rows
FROM fam GROUP BY product_family""")

SUPPLIER_FILE_SUMMARY_SQL = _rows_sql(["Beef Chuck"], """
, staged AS (SELECT source_filename, count(*) AS rows, count(DISTINCT product_code) AS distinct_codes,
                    count(*) FILTER (WHERE category_description IS NULL) AS null_categories
             FROM inventory GROUP BY source_filename),
run AS (SELECT source_filename, count(*) FILTER (WHERE status = 'flagged') AS flagged_rows,
               avg(confidence) AS mean_confidence FROM runrows GROUP BY source_filename)
SELECT s.source_filename, s.rows, s.distinct_codes, s.null_categories,
       coalesce(r.flagged_rows, 0) AS flagged_rows, r.mean_confidence
FROM staged s LEFT JOIN run r ON s.source_filename = r.source_filename""")

REVIEW_REASONS_SQL = _rows_sql(["Beef Chuck"], """
SELECT source_filename, row_number, reason FROM (
  SELECT source_filename, row_number, unnest(list_filter([
    CASE WHEN failure THEN 'failure' END,
    CASE WHEN NOT failure AND cut_invalid THEN 'unknown_cut' END,
    CASE WHEN NOT failure AND grade_invalid THEN 'unknown_grade' END,
    CASE WHEN NOT failure AND unit_invalid THEN 'bad_unit' END,
    CASE WHEN NOT failure AND points < 60 THEN 'low_score' END,
    CASE WHEN confidence < 0.5 THEN 'low_confidence' END], lambda x: x IS NOT NULL)) AS reason
  FROM runrows WHERE status = 'flagged')""", "all")

APPROX_TOP_DESCRIPTIONS_SQL = """
SELECT product_description, CAST(count(*) AS DOUBLE) AS est_count
FROM inventory WHERE product_description IS NOT NULL
GROUP BY product_description
HAVING count(*) >= 0.01 * (SELECT count(*) FROM inventory)
"""


def stock_valuation_by_family(inventory: DataFrame, replies: DataFrame, vocab,
                              categories: list[str] | None = None) -> DataFrame:
    """Stock on hand and its value per category, product family and supplier file.

    Rows are scored as in a category run; a row is valued when both ``on_hand``
    and ``unit_cost`` are present, not NaN and not negative.  ``valued_rows``
    counts them, ``on_hand`` and ``stock_value`` (on hand times unit cost) sum
    over them.  One grouped aggregate, partially aggregated before the shuffle.
    """
    from catalog_enrich.operators.cleaning import union_categories
    from catalog_enrich.operators.extraction import hybrid_scored

    categories = categories or ["Beef Chuck"]
    base = inventory.select("source_filename", "row_number", "product_code", "product_description",
                            "category_description", "on_hand", "unit_cost")
    rows = union_categories(base, categories).withColumnRenamed("requested", "context")
    scored = hybrid_scored(rows, replies, vocab, contexts=categories)
    fam = F.concat_ws("", F.col("category_description"), F.col("subprimal"), F.col("grade"),
                      size_text(F.col("size")))

    def usable(c: str):
        return F.col(c).isNotNull() & ~F.isnan(c) & (F.col(c) >= 0)

    valued = usable("on_hand") & usable("unit_cost")
    return (scored.select(F.col("context").alias("category"), fam.alias("product_family"),
                          "source_filename", valued.alias("_v"), "on_hand", "unit_cost")
            .groupBy("category", "product_family", "source_filename")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if("_v").cast("long").alias("valued_rows"),
                 F.coalesce(F.sum(F.when(F.col("_v"), F.col("on_hand"))), F.lit(0.0)).alias("on_hand"),
                 F.coalesce(F.sum(F.when(F.col("_v"), F.col("on_hand") * F.col("unit_cost"))),
                            F.lit(0.0)).alias("stock_value")))

STOCK_VALUATION_BY_FAMILY_SQL = _rows_sql(["Beef Chuck"], """
, v AS (
  SELECT category, source_filename, on_hand, unit_cost,
         coalesce(category_description, '') || coalesce(subprimal, '') || coalesce(grade, '')
         || coalesce(regexp_replace(CAST(size AS VARCHAR), '\\.0$', ''), '') AS product_family,
         on_hand IS NOT NULL AND NOT isnan(on_hand) AND on_hand >= 0
         AND unit_cost IS NOT NULL AND NOT isnan(unit_cost) AND unit_cost >= 0 AS valued
  FROM runrows)
SELECT category, product_family, source_filename, count(*) AS rows,
       count(*) FILTER (WHERE valued) AS valued_rows,
       coalesce(sum(on_hand) FILTER (WHERE valued), 0.0) AS on_hand,
       coalesce(sum(on_hand * unit_cost) FILTER (WHERE valued), 0.0) AS stock_value
FROM v GROUP BY category, product_family, source_filename""")
