"""Text rules that read attributes out of abbreviated product descriptions.

Each rule is a column expression over the description, so a whole table is
processed in one projection with no shuffle.  The vocabularies below are the
fixed rule sets of the catalog profile; cut rules come from the taxonomy
workbook instead (see :class:`catalog_enrich.operators.taxonomy.Vocabulary`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_enrich.functions.text import NOT_AFTER_WORD, NOT_BEFORE_WORD, WORD_CHAR, whole_word_match

# Category keyword rules, numbered 1..6: (category, keywords).  A space inside a
# keyword matches one or more white-space characters.  With the default
# priority the highest-numbered matching rule wins.
CATEGORY_RULES: list[tuple[str, list[str]]] = [
    ("Beef Chuck", ["beef chuck", "chuck beef", "shoulder clod", "flat iron", "chuck roll"]),
    ("Beef Loin", ["beef loin", "tenderloin", "filet mignon", "strip loin", "porterhouse", "t-bone"]),
    ("Beef Rib", ["beef rib", "ribeye", "prime rib", "rib roast", "rib steak", "tomahawk"]),
    ("Pork", ["pork", "ham", "bacon", "loin", "tenderloin", "shoulder", "boston butt",
              "spare ribs", "spareribs", "belly"]),
    ("Chicken", ["chicken", "broiler", "fryer", "roaster", "breast", "thigh", "leg", "wing",
                 "drumstick"]),
    ("Lamb", ["lamb", "mutton", "rack", "loin", "leg", "shank", "shoulder"]),
]
UNCATEGORIZED = "Uncategorized"

# Grade words searched in the text, in this order, with the value each gives.
GRADE_WORDS: list[tuple[str, str]] = [
    ("prime", "Prime"), ("choice", "Choice"), ("select", "Select"), ("utility", "Utility"),
    ("wagyu", "Wagyu"), ("creekstone angus", "Creekstone Angus"), ("angus", "Angus"),
    ("certified angus", "Certified Angus"), ("no grade", "No Grade"),
]

# Brand keywords by priority.
BRAND_KEYWORDS: list[str] = ["certified", "angus", "creekstone", "wagyu"]

# Number, optional white space, then '#' or a weight unit that is not followed
# by a word character.  ``2/5kg`` gives 5; ``5 lbs`` gives no match.
SIZE_PATTERN = r"(?iU)([0-9]+(?:\.[0-9]+)?)\s*(#|(?:oz|lb|kg|g)" + NOT_BEFORE_WORD + ")"
# The same, case-sensitive: only lower-case units count (used to backfill replies).
SIZE_PATTERN_LOWER = r"(?U)([0-9]+(?:\.[0-9]+)?)\s*(#|(?:oz|lb|kg|g)" + NOT_BEFORE_WORD + ")"
# Bone-in: 'bone', at most one character of any kind, 'in', as a whole word.
BONE_IN_PATTERN = r"(?su)" + NOT_AFTER_WORD + "bone.?in" + NOT_BEFORE_WORD


def category_expr(description: Column, priority: str = "last") -> Column:
    """Category implied by the description's keywords, ``Uncategorized`` when none match."""
    if priority not in ("last", "first"):
        raise ValueError("priority must be 'last' or 'first'")
    ordered = list(reversed(CATEGORY_RULES)) if priority == "last" else CATEGORY_RULES
    expr = None
    for category, keywords in ordered:
        cond = F.coalesce(whole_word_match(description, keywords, flexible_space=True), F.lit(False))
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr.otherwise(F.lit(UNCATEGORIZED))


def categorize(df: DataFrame, priority: str = "last") -> DataFrame:
    """Fill only null categories from the description's keyword rules."""
    return df.withColumn(
        "category_description",
        F.coalesce(F.col("category_description"),
                   category_expr(F.col("product_description"), priority)))


def grade_rule_expr(description: Column) -> Column:
    """First grade word (fixed order) occurring as a whole word, in title case."""
    expr = None
    for word, value in GRADE_WORDS:
        cond = whole_word_match(description, [word])
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr


def size_rule_exprs(description: Column, pattern: str = SIZE_PATTERN) -> tuple[Column, Column]:
    """(size, size_uom) from the leftmost number followed by a weight unit."""
    hit = F.coalesce(description.rlike(pattern), F.lit(False))
    size = F.when(hit, F.regexp_extract(description, pattern, 1).try_cast("double"))
    uom = F.when(hit, F.lower(F.regexp_extract(description, pattern, 2)))
    return size, uom


def bone_in_expr(description: Column) -> Column:
    """True when the lower-cased text says bone-in; false for null."""
    return F.coalesce(F.lower(description).rlike(BONE_IN_PATTERN), F.lit(False))


def brand_rule_expr(description: Column) -> Column:
    """Brand phrase starting at the word holding the highest-priority keyword found."""
    low = F.lower(description)
    expr = None
    for kw in BRAND_KEYWORDS:
        pattern = (rf"(?iu){WORD_CHAR}*" + kw + rf"{WORD_CHAR}*(?:(?U:\s)++{WORD_CHAR}++)*+")
        cond = F.contains(low, F.lit(kw))
        val = F.nullif(F.regexp_extract(description, pattern, 0), F.lit(""))
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr


# Reference SQL (DuckDB dialect; RE2 has no lookaround, so a word boundary is
# spelled as a start/end-or-non-word-character group).  The test suite compares
# the rule jobs with it.
_NW = r"[^\p{L}\p{N}_]"
_WS = r"[\s\x{0B}\x{85}\p{Z}]"


def _sql_whole(terms: list[str], flexible_space: bool = False) -> str:
    import re as _re
    alts = []
    for t in terms:
        parts = [_re.escape(p) for p in t.split(" ") if p] if flexible_space else [_re.escape(t)]
        alts.append((_WS + "+").join(parts))
    return f"(?i)(^|{_NW})(" + "|".join(alts) + f")($|{_NW})"


def _sql_literal(pattern: str) -> str:
    return "'" + pattern.replace("'", "''") + "'"


CATEGORIZE_SQL = (
    "SELECT source_filename, row_number, product_description, CASE WHEN category_description IS NOT NULL "
    "THEN category_description "
    + " ".join(f"WHEN regexp_matches(product_description, {_sql_literal(_sql_whole(kws, True))}) THEN '{cat}'"
               for cat, kws in reversed(CATEGORY_RULES))
    + " ELSE 'Uncategorized' END AS category_description FROM inventory")

EXTRACT_GRADE_SQL = (
    "SELECT source_filename, row_number, product_description, CASE "
    + " ".join(f"WHEN regexp_matches(product_description, {_sql_literal(_sql_whole([w]))}) THEN '{v}'"
               for w, v in GRADE_WORDS)
    + " END AS grade FROM inventory")

_SIZE_SQL = r"(?i)([0-9]+(?:\.[0-9]+)?)" + _WS + r"*(?:(#)|(oz|lb|kg|g)(?:$|" + _NW + "))"

EXTRACT_SIZE_SQL = f"""
SELECT source_filename, row_number, product_description,
       CASE WHEN regexp_matches(product_description, {_sql_literal(_SIZE_SQL)})
            THEN CAST(regexp_extract(product_description, {_sql_literal(_SIZE_SQL)}, 1) AS DOUBLE)
       END AS size,
       CASE WHEN regexp_matches(product_description, {_sql_literal(_SIZE_SQL)})
            THEN lower(coalesce(
                   nullif(regexp_extract(product_description, {_sql_literal(_SIZE_SQL)}, 2), ''),
                   regexp_extract(product_description, {_sql_literal(_SIZE_SQL)}, 3)))
       END AS size_uom
FROM inventory
"""

_BONE_SQL = _sql_literal("(^|" + _NW + r")bone(?s:.)?in($|" + _NW + ")")

EXTRACT_BONE_IN_SQL = f"""
SELECT source_filename, row_number, product_description,
       coalesce(regexp_matches(lower(product_description), {_BONE_SQL}), false) AS bone_in
FROM inventory
"""

_WORD_SQL = r"[\p{L}\p{N}_]"

EXTRACT_BRAND_SQL = (
    "SELECT source_filename, row_number, product_description, CASE "
    + " ".join(
        f"WHEN contains(lower(product_description), '{kw}') THEN nullif(regexp_extract(product_description, "
        + _sql_literal(f"(?i){_WORD_SQL}*{kw}{_WORD_SQL}*(?:{_WS}+{_WORD_SQL}+)*") + ", 0), '')"
        for kw in BRAND_KEYWORDS)
    + " END AS brand FROM inventory")
