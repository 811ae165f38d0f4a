"""Cleaning and shaping of staged inventory and product-export rows.

Every function is a narrow transformation (projection or filter) unless noted,
so a chain of them compiles into one whole-stage-codegen span and filters reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from catalog_enrich.functions.text import contains_ci, contains_ci_whole_word, trim_ws
from catalog_enrich.operators.rules import categorize

STANDARD_COLUMNS = ["product_code", "product_description", "category_description"]

# Header aliases: standard column -> accepted header spellings (compared trimmed
# and lower-cased).  Any other header keeps its spelling.
HEADER_ALIASES: dict[str, list[str]] = {
    "product_code": ["product_code", "product code", "item_code", "item code", "code", "sku"],
    "product_description": ["product_description", "product description", "product description 1",
                            "description", "product_name", "item_name"],
    "category_description": ["category_description", "category", "product category", "department",
                             "dept", "group"],
}

OUTPUT_COLUMNS = ["source_filename", "row_number", "product_code", "product_description",
                  "category_description", "subprimal", "grade", "size", "size_uom", "brand",
                  "bone_in", "confidence"]
_OUTPUT_TYPES = {"subprimal": "string", "grade": "string", "size": "double", "size_uom": "string",
                 "brand": "string", "bone_in": "boolean", "confidence": "double"}


def header_target(header: Column) -> Column:
    """Standard name for a header (trimmed, lower-cased alias match), else the header as written."""
    key = F.lower(trim_ws(header))
    expr = None
    for target, aliases in HEADER_ALIASES.items():
        cond = key.isin(*aliases)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return expr.otherwise(header)


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip outer Unicode white space from every string column; other columns untouched."""
    cols = {f.name: trim_ws(F.col(f.name)) for f in df.schema.fields
            if isinstance(f.dataType, StringType)}
    return df.withColumns(cols) if cols else df


def clean_inventory(df: DataFrame, priority: str = "last") -> DataFrame:
    """Trim every text column, then fill null categories from the description's keywords."""
    return categorize(trim_strings(df), priority)


def ensure_columns(df: DataFrame, columns: list[str] = STANDARD_COLUMNS) -> DataFrame:
    """Add any missing required column as a null string."""
    missing = {c: F.lit(None).cast("string") for c in columns if c not in df.columns}
    return df.withColumns(missing) if missing else df


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns by ``mapping``; entries naming absent columns are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def merge_descriptions_expr(primary: Column, secondary: Column) -> Column:
    """The first part (if non-null) and the second (if it holds text), joined by a space and trimmed.

    Null when no part remains.
    """
    second = F.when(trim_ws(secondary) != F.lit(""), secondary)
    joined = F.concat_ws(" ", primary, second)
    return F.when(primary.isNotNull() | second.isNotNull(), trim_ws(joined))


def merge_descriptions(df: DataFrame, primary: str = "productdescription",
                       secondary: str = "productdescription2",
                       output: str = "product_description") -> DataFrame:
    """Add ``output`` merged from two description columns; no-op if ``primary`` is absent."""
    if primary not in df.columns:
        return df
    sec = F.col(secondary) if secondary in df.columns else F.lit(None).cast("string")
    return df.withColumn(output, merge_descriptions_expr(F.col(primary), sec))


def _find_ci(df: DataFrame, name: str) -> str | None:
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    return None


def transform_product_export(export: DataFrame) -> DataFrame:
    """Product export rows shaped like inventory rows.

    Headers match ignoring case.  ``brand`` comes from ``branddescription``; the
    two description halves are merged; ``product_code`` and
    ``category_description`` copy ``itemnumber`` and ``productcategory``; a
    standard column with no source is ``''``.
    """
    def col_or(name: str, default: Column) -> Column:
        found = _find_ci(export, name)
        return F.col(found) if found else default

    empty = F.lit("").cast("string")
    null = F.lit(None).cast("string")
    item = col_or("itemnumber", null)
    d1 = col_or("productdescription", null)
    d2 = col_or("productdescription2", null)
    merged = merge_descriptions_expr(d1, d2) if _find_ci(export, "productdescription") else empty
    return export.select(
        item.alias("itemnumber"), d1.alias("productdescription"), d2.alias("productdescription2"),
        col_or("branddescription", null).alias("brand"), col_or("uom", null).alias("uom"),
        col_or("itemnumber", empty).alias("product_code"),
        merged.alias("product_description"),
        col_or("productcategory", empty).alias("category_description"))


def filter_category_exact(df: DataFrame, category: str = "Beef Chuck") -> DataFrame:
    """Rows whose category equals ``category`` ignoring case (no trimming)."""
    return df.filter(F.lower(F.col("category_description")) == F.lit(category.lower()))


def category_contains(category: Column, name: str, whole_word: bool = False) -> Column:
    """Literal, case-insensitive containment of ``name`` in the category; false for null."""
    if whole_word:
        return contains_ci_whole_word(category, name)
    return contains_ci(category, name)


def filter_category_contains(df: DataFrame, category: str = "Beef Chuck",
                             whole_word: bool = False) -> DataFrame:
    """Rows whose category contains ``category`` as literal text, ignoring case."""
    return df.filter(category_contains(F.col("category_description"), category, whole_word))


def union_categories(df: DataFrame, requested: list[str], whole_word: bool = False) -> DataFrame:
    """Rows of several requested categories in one table, once per matching request.

    One scan: each row gets the array of requests it matches and is exploded,
    instead of one scan and union per request.
    """
    matches = F.array_compact(F.array(*[
        F.when(category_contains(F.col("category_description"), name, whole_word), F.lit(name))
        for name in requested]))
    return (df.withColumn("_req", matches)
            .filter(F.size("_req") > 0)
            .select(F.explode("_req").alias("requested"), "*").drop("_req"))


def project_output(df: DataFrame) -> DataFrame:
    """The fixed 12-column output; absent attributes are null and an absent bone-in flag is false."""
    cols = []
    for c in OUTPUT_COLUMNS:
        if c in df.columns:
            cols.append(F.col(c))
        elif c == "bone_in":
            cols.append(F.lit(False).alias(c))
        else:
            cols.append(F.lit(None).cast(_OUTPUT_TYPES.get(c, "string")).alias(c))
    return df.select(*cols)


def quality_status(needs_review: Column, confidence: Column) -> Column:
    """``flagged`` when the row needs review or its confidence is under 0.5, else ``clean``."""
    flagged = F.coalesce(needs_review, F.lit(False)) | F.coalesce(confidence < 0.5, F.lit(False))
    return F.when(flagged, F.lit("flagged")).otherwise(F.lit("clean"))


def quality_split(scored: DataFrame) -> DataFrame:
    """Add ``status`` (clean or flagged), decided before any projection."""
    return scored.withColumn("status", quality_status(F.col("needs_review"), F.col("confidence")))


def dedupe_records(df: DataFrame, key: list[str] = STANDARD_COLUMNS) -> DataFrame:
    """One row per key (nulls equal), keeping the smallest ``(source_filename, row_number)``.

    A grouped ``min`` over the lineage struct is partially aggregated before the
    shuffle, so a key repeated millions of times costs one row per map task.
    """
    first = F.min(F.struct("source_filename", "row_number"))
    return (df.groupBy(*key).agg(first.alias("_first"))
            .select(*key, "_first.source_filename", "_first.row_number"))


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what some of the cleaning jobs return; the test suite compares the jobs with it.
FILTER_CATEGORY_EXACT_SQL = """
SELECT source_filename, row_number, product_code, product_description, category_description
FROM inventory WHERE lower(category_description) = 'beef chuck'
"""

FILTER_CATEGORY_CONTAINS_SQL = """
SELECT source_filename, row_number, product_code, product_description, category_description
FROM inventory WHERE contains(lower(category_description), 'beef chuck')
"""

UNION_CATEGORIES_SQL = """
SELECT r.requested, i.source_filename, i.row_number, i.category_description
FROM inventory i
JOIN (VALUES ('Beef Chuck'), ('Chuck'), ('Beef Loin')) AS r(requested)
  ON contains(lower(i.category_description), lower(r.requested))
"""

DEDUPE_RECORDS_SQL = """
SELECT product_code, product_description, category_description,
       first(source_filename ORDER BY source_filename, row_number) AS source_filename,
       first(row_number ORDER BY source_filename, row_number) AS row_number
FROM inventory
GROUP BY product_code, product_description, category_description
"""

PROJECT_OUTPUT_SQL = """
SELECT source_filename, row_number, product_code, product_description, category_description,
       CAST(NULL AS VARCHAR) AS subprimal, CAST(NULL AS VARCHAR) AS grade, CAST(NULL AS DOUBLE) AS size,
       CAST(NULL AS VARCHAR) AS size_uom, CAST(NULL AS VARCHAR) AS brand, false AS bone_in,
       CAST(NULL AS DOUBLE) AS confidence
FROM inventory
"""

RENAME_COLUMNS_SQL = """
SELECT itemnumber AS product_code, productdescription, productdescription2,
       branddescription AS brand, productcategory AS category_description, uom
FROM product_export
"""

_TRIM = r"regexp_replace({x}, '^[\s\x{{0B}}\x{{85}}\p{{Z}}]+|[\s\x{{0B}}\x{{85}}\p{{Z}}]+$', '', 'g')"

TRIM_STRINGS_SQL = (
    "SELECT " + ", ".join(
        (_TRIM.format(x=c) + f" AS {c}") if c in ("source_filename", "product_code", "product_description",
                                                 "category_description", "location") else c
        for c in ["source_filename", "row_number", "product_code", "product_description",
                  "category_description", "on_hand", "unit_cost", "location", "staged_at"])
    + " FROM inventory")

_SECOND_PART = ("CASE WHEN " + _TRIM.format(x="productdescription2")
                + " <> '' THEN productdescription2 END")

MERGE_DESCRIPTIONS_SQL = f"""
SELECT itemnumber, productdescription, productdescription2,
  CASE WHEN productdescription IS NULL AND (productdescription2 IS NULL
            OR {_TRIM.format(x="productdescription2")} = '') THEN NULL
       ELSE {_TRIM.format(x="concat_ws(' ', productdescription, " + _SECOND_PART + ")")}
  END AS product_description
FROM product_export
"""

TRANSFORM_PRODUCT_EXPORT_SQL = f"""
SELECT itemnumber, productdescription, productdescription2, branddescription AS brand, uom,
       itemnumber AS product_code,
       CASE WHEN productdescription IS NULL AND (productdescription2 IS NULL
                 OR {_TRIM.format(x="productdescription2")} = '') THEN NULL
            ELSE {_TRIM.format(x="concat_ws(' ', productdescription, " + _SECOND_PART + ")")}
       END AS product_description,
       productcategory AS category_description
FROM product_export
"""
