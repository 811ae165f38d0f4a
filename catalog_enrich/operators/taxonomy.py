"""Cut and grade vocabularies from the taxonomy workbook, and lookups against them.

The workbook arrives as one row per sheet row (``sheet, sheet_ord, row, name,
synonyms``).  Sheets whose name starts with ``Beef`` are primal cuts, the
``Grades`` sheet holds grades, every other sheet is ignored.  People maintain the
vocabularies, so they fit on one machine: :class:`Vocabulary` collects them once
and compiles them into hashed lookups that every task evaluates, with no join or
shuffle.  A lookup costs the same with ten cuts and with tens of thousands.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_enrich.functions.lookup import HashedLookup, TermIndex
from catalog_enrich.functions.text import trim_ws


def _synonym_list(cell: Column) -> Column:
    """Comma-split synonym cell, each part trimmed, order and empty parts kept."""
    parts = F.split(cell, ",", -1)
    return F.when(cell.isNull(), F.array().cast("array<string>")).otherwise(
        F.transform(parts, lambda p: trim_ws(p)))


def cut_taxonomy(taxonomy_rows: DataFrame) -> DataFrame:
    """Ordered cut vocabulary: ``primal, primal_ord, cut, cut_ord, synonyms``.

    A cut listed twice in a sheet keeps its first position and the synonyms of
    its last row.
    """
    rows = (taxonomy_rows
            .filter(F.col("sheet").startswith("Beef") & F.col("name").isNotNull())
            .select(F.regexp_replace("sheet", r"^Beef ", "").alias("primal"),
                    "sheet_ord", "row", F.col("name").alias("cut"),
                    _synonym_list(F.col("synonyms")).alias("synonyms")))
    return (rows.groupBy("primal", "cut")
            .agg(F.min("sheet_ord").cast("int").alias("primal_ord"),
                 F.min("row").cast("int").alias("cut_ord"),
                 F.max_by("synonyms", "row").alias("synonyms"))
            .select("primal", "primal_ord", "cut", "cut_ord", "synonyms"))


def grade_taxonomy(taxonomy_rows: DataFrame) -> DataFrame:
    """Ordered grade vocabulary from the ``Grades`` sheet: ``grade, grade_ord, synonyms``."""
    rows = (taxonomy_rows
            .filter((F.col("sheet") == "Grades") & F.col("name").isNotNull())
            .select(F.col("name").alias("grade"), "row",
                    _synonym_list(F.col("synonyms")).alias("synonyms")))
    return (rows.groupBy("grade")
            .agg(F.min("row").cast("int").alias("grade_ord"),
                 F.max_by("synonyms", "row").alias("synonyms")))


def workbook_vocabulary(taxonomy_rows: DataFrame) -> DataFrame:
    """Names and synonyms of every sheet of several workbooks, each name once.

    ``taxonomy_rows`` has a ``workbook_id`` too.  A name keeps its first place among
    the sheet's names and the synonyms of its last row.
    """
    names = taxonomy_rows.groupBy("workbook_id", "sheet", "sheet_ord", "name").agg(
        F.min("row").alias("first_row"), F.max_by(_synonym_list(F.col("synonyms")), "row").alias("synonyms"))
    place = F.row_number().over(Window.partitionBy("workbook_id", "sheet").orderBy("first_row")) - 1
    return names.select("workbook_id", "sheet", "sheet_ord", "name", place.alias("name_ord"), "synonyms")


def vocabulary_terms(taxonomy_rows: DataFrame) -> DataFrame:
    """Distinct case-sensitive terms (names and synonyms) per primal and for ``Grades``."""
    cuts = cut_taxonomy(taxonomy_rows).select(
        F.col("primal").alias("scope"),
        F.explode(F.array_union(F.array("cut"), F.col("synonyms"))).alias("term"))
    grades = grade_taxonomy(taxonomy_rows).select(
        F.lit("Grades").alias("scope"),
        F.explode(F.array_union(F.array("grade"), F.col("synonyms"))).alias("term"))
    return cuts.unionByName(grades).distinct()


@dataclass(frozen=True)
class Cut:
    name: str
    ord: int
    synonyms: tuple[str, ...]

    @property
    def terms(self) -> list[str]:
        """The name and its non-empty synonyms, as used by text rules."""
        return [self.name] + [s for s in self.synonyms if s != ""]


@dataclass(frozen=True)
class Grade:
    name: str
    ord: int
    synonyms: tuple[str, ...]


@dataclass
class Vocabulary:
    """The collected cut and grade vocabularies, compiled into column expressions."""

    primals: list[str] = field(default_factory=list)
    cuts: dict[str, list[Cut]] = field(default_factory=dict)
    grades: list[Grade] = field(default_factory=list)

    @classmethod
    def from_taxonomy(cls, taxonomy_rows: DataFrame) -> Vocabulary:
        """Collect both vocabularies in one small job (the workbook has a fixed, small size)."""
        cuts_df = cut_taxonomy(taxonomy_rows).select(
            F.lit("cut").alias("kind"), "primal", "primal_ord", F.col("cut").alias("name"),
            F.col("cut_ord").alias("ord"), "synonyms")
        grades_df = grade_taxonomy(taxonomy_rows).select(
            F.lit("grade").alias("kind"), F.lit(None).cast("string").alias("primal"),
            F.lit(None).cast("int").alias("primal_ord"), F.col("grade").alias("name"),
            F.col("grade_ord").alias("ord"), "synonyms")
        collected = cuts_df.unionByName(grades_df).collect()
        primal_ord: dict[str, int] = {}
        cuts: dict[str, list[Cut]] = {}
        grades: list[Grade] = []
        for r in collected:
            if r.kind == "grade":
                grades.append(Grade(r.name, r.ord, tuple(r.synonyms)))
                continue
            primal_ord[r.primal] = min(primal_ord.get(r.primal, r.primal_ord), r.primal_ord)
            cuts.setdefault(r.primal, []).append(Cut(r.name, r.ord, tuple(r.synonyms)))
        for lst in cuts.values():
            lst.sort(key=lambda c: (c.ord, c.name))
        primals = sorted(primal_ord, key=lambda p: (primal_ord[p], p))
        grades.sort(key=lambda g: (g.ord, g.name))
        return cls(primals=primals, cuts=cuts, grades=grades)

    # ---- routing -----------------------------------------------------------
    def route_expr(self, category: Column) -> Column:
        """Primal for a category text: exact ``Beef <primal>``, else the first primal
        named in a category mentioning beef or steak, else null."""
        expr = None
        for p in self.primals:
            cond = category == F.lit("Beef " + p)
            expr = F.when(cond, F.lit(p)) if expr is None else expr.when(cond, F.lit(p))
        low = F.lower(category)
        beefy = F.contains(low, F.lit("beef")) | F.contains(low, F.lit("steak"))
        for p in self.primals:
            cond = beefy & F.contains(low, F.lit(p.lower()))
            expr = F.when(cond, F.lit(p)) if expr is None else expr.when(cond, F.lit(p))
        return F.lit(None).cast("string") if expr is None else expr

    def route_value(self, category: str | None) -> str | None:
        """:meth:`route_expr` for a known category text, evaluated on the driver."""
        if category is None:
            return None
        for p in self.primals:
            if category == "Beef " + p:
                return p
        low = category.lower()
        if "beef" in low or "steak" in low:
            for p in self.primals:
                if p.lower() in low:
                    return p
        return None

    def infer_primal_expr(self, description: Column) -> Column:
        """First primal, in taxonomy order, whose name is a substring of the text; else ``Generic``."""
        low = F.lower(description)
        expr = None
        for p in self.primals:
            cond = F.contains(low, F.lit(p.lower()))
            expr = F.when(cond, F.lit(p)) if expr is None else expr.when(cond, F.lit(p))
        return F.lit("Generic") if expr is None else expr.otherwise(F.lit("Generic"))

    # ---- text rules --------------------------------------------------------
    def subprimal_rule_expr(self, description: Column, primal: Column | str) -> Column:
        """Lower-cased name of the first cut of ``primal`` with a whole-word term in the text."""
        one = isinstance(primal, str)
        terms = [(term, {"primal": p, "place": place, "cut": cut.name.lower()})
                 for p in ([primal] if one else self.primals)
                 for place, cut in enumerate(self.cuts.get(p, [])) for term in cut.terms]
        if not terms:
            return F.lit(None).cast("string")
        index = TermIndex(terms, "primal string, place int, cut string")
        found = index.found(description) if one else index.found(description, lambda e: e["primal"] == primal)
        return F.array_min(F.transform(found, lambda e: F.struct(e["place"], e["cut"])))["cut"]

    # ---- canonical lookups ---------------------------------------------------
    def cut_names(self, primal: str) -> list[str]:
        return [c.name for c in self.cuts.get(primal, [])]

    def canonical_cut_expr(self, value: Column, primal: Column | str) -> Column:
        """Lower-cased canonical cut for ``value`` under ``primal`` (case-insensitive), else null."""
        names = {p + "\u0000" + c.name.lower(): c.name.lower() for p in self.primals for c in self.cuts.get(p, [])}
        if not names:
            return F.lit(None).cast("string")
        p_col = F.lit(primal) if isinstance(primal, str) else primal
        key = F.concat(p_col, F.lit("\u0000"), F.lower(value))
        return HashedLookup(((k, {"cut": v}) for k, v in names.items()), "cut string").first(key)["cut"]

    def grade_term_map(self) -> dict[str, str]:
        """Lower-cased grade term -> lower-cased grade name; the lowest grade row wins."""
        mapping: dict[str, str] = {}
        for g in self.grades:  # already in grade order
            for term in [g.name, *g.synonyms]:
                mapping.setdefault(term.lower(), g.name.lower())
        return mapping

    def canonical_grade_expr(self, value: Column) -> Column:
        """Lower-cased canonical grade for a grade or synonym (case-insensitive), else null."""
        mapping = self.grade_term_map()
        if not mapping:
            return F.lit(None).cast("string")
        grades = HashedLookup(((k, {"grade": v}) for k, v in mapping.items()), "grade string")
        return grades.first(F.lower(value))["grade"]

    def primal_cuts_expr(self, primal: Column) -> Column:
        """Array of the primal's cut names in order; empty (never null) when unknown."""
        cuts = HashedLookup(((p, {"cuts": self.cut_names(p)}) for p in self.primals), "cuts array<string>")
        return F.coalesce(cuts.first(primal)["cuts"], F.array().cast("array<string>"))


def route_category(inventory: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Primal per distinct non-null category text (see :meth:`Vocabulary.route_expr`)."""
    cats = inventory.select("category_description").where(
        F.col("category_description").isNotNull()).distinct()
    return cats.select("category_description",
                       vocab.route_expr(F.col("category_description")).alias("primal"))


def infer_primal(inventory: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Guessed primal per distinct non-null description, ``Generic`` when none is named."""
    descs = inventory.select("product_description").where(
        F.col("product_description").isNotNull()).distinct()
    return descs.select("product_description",
                        vocab.infer_primal_expr(F.col("product_description")).alias("primal"))


def taxonomy_lookup(inventory: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Each distinct category with its routed primal and that primal's ordered cut list."""
    routed = route_category(inventory, vocab)
    return routed.select("category_description", "primal",
                         vocab.primal_cuts_expr(F.col("primal")).alias("cuts"))


def canonical_subprimal(values: DataFrame, vocab: Vocabulary, primal: str = "Chuck") -> DataFrame:
    """Check distinct cut names against the primal's canonical cuts."""
    canon = vocab.canonical_cut_expr(F.col("subprimal"), primal)
    return values.select(
        "subprimal",
        F.coalesce(canon, F.col("subprimal")).alias("canonical"),
        canon.isNotNull().alias("valid"))


def canonical_grade(values: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Map distinct grade values or synonyms to canonical grade names."""
    canon = vocab.canonical_grade_expr(F.col("grade"))
    return values.select(
        "grade", F.coalesce(canon, F.col("grade")).alias("canonical"),
        canon.isNotNull().alias("valid"))


# Reference SQL (DuckDB dialect, tables as views under their names); the test
# suite compares the taxonomy jobs with it.
_SQL_TRIM = r"regexp_replace({x}, '^[\s\x{{0B}}\x{{85}}\p{{Z}}]+|[\s\x{{0B}}\x{{85}}\p{{Z}}]+$', '', 'g')"
_SQL_SYNONYMS = ("CASE WHEN synonyms IS NULL THEN CAST([] AS VARCHAR[]) ELSE "
                 "list_transform(string_split(synonyms, ','), lambda s: " + _SQL_TRIM.format(x="s") + ") END")

CUT_TAXONOMY_SQL = f"""
SELECT primal, CAST(min(sheet_ord) AS INTEGER) AS primal_ord, name AS cut,
       CAST(min("row") AS INTEGER) AS cut_ord, arg_max(syn, "row") AS synonyms
FROM (SELECT regexp_replace(sheet, '^Beef ', '') AS primal, sheet_ord, "row", name,
             {_SQL_SYNONYMS} AS syn
      FROM taxonomy_rows WHERE starts_with(sheet, 'Beef') AND name IS NOT NULL)
GROUP BY primal, name
"""

GRADE_TAXONOMY_SQL = f"""
SELECT name AS grade, CAST(min("row") AS INTEGER) AS grade_ord, arg_max(syn, "row") AS synonyms
FROM (SELECT "row", name, {_SQL_SYNONYMS} AS syn FROM taxonomy_rows
      WHERE sheet = 'Grades' AND name IS NOT NULL)
GROUP BY name
"""

VOCABULARY_TERMS_SQL = f"""
SELECT DISTINCT scope, term FROM (
  SELECT primal AS scope, unnest(list_prepend(cut, synonyms)) AS term FROM ({CUT_TAXONOMY_SQL})
  UNION ALL
  SELECT 'Grades', unnest(list_prepend(grade, synonyms)) FROM ({GRADE_TAXONOMY_SQL}))
"""

_SQL_PRIMALS = """
SELECT regexp_replace(sheet, '^Beef ', '') AS primal, min(sheet_ord) AS ord
FROM taxonomy_rows WHERE starts_with(sheet, 'Beef') AND name IS NOT NULL GROUP BY 1
"""

ROUTE_CATEGORY_SQL = f"""
WITH p AS ({_SQL_PRIMALS}),
c AS (SELECT DISTINCT category_description AS cat FROM inventory WHERE category_description IS NOT NULL)
SELECT cat AS category_description, coalesce(
  (SELECT primal FROM p WHERE c.cat = 'Beef ' || p.primal ORDER BY ord, primal LIMIT 1),
  CASE WHEN contains(lower(c.cat), 'beef') OR contains(lower(c.cat), 'steak') THEN
    (SELECT primal FROM p WHERE contains(lower(c.cat), lower(p.primal)) ORDER BY ord, primal LIMIT 1) END
  ) AS primal
FROM c
"""

INFER_PRIMAL_SQL = f"""
WITH p AS ({_SQL_PRIMALS}),
d AS (SELECT DISTINCT product_description AS txt FROM inventory WHERE product_description IS NOT NULL)
SELECT txt AS product_description, coalesce(
  (SELECT primal FROM p WHERE contains(lower(d.txt), lower(p.primal)) ORDER BY ord, primal LIMIT 1),
  'Generic') AS primal
FROM d
"""

TAXONOMY_LOOKUP_SQL = f"""
WITH r AS ({ROUTE_CATEGORY_SQL}),
t AS ({CUT_TAXONOMY_SQL}),
l AS (SELECT primal, list(cut ORDER BY cut_ord, cut) AS cuts FROM t GROUP BY primal)
SELECT r.category_description, r.primal, coalesce(l.cuts, CAST([] AS VARCHAR[])) AS cuts
FROM r LEFT JOIN l ON r.primal = l.primal
"""

EXTRACT_SUBPRIMAL_SQL = f"""
WITH t AS ({CUT_TAXONOMY_SQL}),
terms AS (SELECT cut, cut_ord, unnest(list_prepend(cut, list_filter(synonyms, lambda s: s <> ''))) AS term
          FROM t WHERE primal = 'Chuck')
SELECT i.source_filename, i.row_number, i.product_description,
  (SELECT lower(terms.cut) FROM terms
   WHERE regexp_matches(i.product_description,
         '(?i)(^|[^\\p{{L}}\\p{{N}}_])' || regexp_escape(terms.term) || '($|[^\\p{{L}}\\p{{N}}_])')
   ORDER BY terms.cut_ord, terms.cut LIMIT 1) AS subprimal
FROM inventory i
"""

# CTEs over the parsed reply log (see ``catalog_enrich.functions.replies``):
# the chuck cut names, grade terms (lowest grade row wins) and ok replies' fields.
REPLY_VOCABULARY_CTES = f""",
cuts AS (SELECT DISTINCT lower(cut) AS canon FROM ({CUT_TAXONOMY_SQL}) WHERE primal = 'Chuck'),
gterms AS (SELECT lower(term) AS term, arg_min(lower(grade), grade_ord) AS canon
           FROM (SELECT grade, grade_ord, unnest(list_prepend(grade, synonyms)) AS term
                 FROM ({GRADE_TAXONOMY_SQL}))
           GROUP BY lower(term)),
ok AS (SELECT DISTINCT reply_id, context,
         nullif(json_extract_string(j, '$.subprimal'), 'null') AS subprimal,
         nullif(json_extract_string(j, '$.grade'), 'null') AS grade,
         TRY_CAST(json_extract_string(j, '$.size') AS DOUBLE) AS size,
         nullif(json_extract_string(j, '$.size_uom'), 'null') AS size_uom
       FROM parsed WHERE status = 'ok')
"""


def _canonical_sql(kind: str) -> str:
    from catalog_enrich.functions.replies import _PARSED
    if kind == "cut":
        return _PARSED + REPLY_VOCABULARY_CTES + """
SELECT DISTINCT o.subprimal, coalesce(c.canon, o.subprimal) AS canonical, c.canon IS NOT NULL AS valid
FROM ok o LEFT JOIN cuts c ON lower(o.subprimal) = c.canon
WHERE o.subprimal IS NOT NULL
"""
    return _PARSED + REPLY_VOCABULARY_CTES + """
SELECT DISTINCT o.grade, coalesce(g.canon, o.grade) AS canonical, g.canon IS NOT NULL AS valid
FROM ok o LEFT JOIN gterms g ON lower(o.grade) = g.term
WHERE o.grade IS NOT NULL
"""


CANONICAL_SUBPRIMAL_SQL = _canonical_sql("cut")
CANONICAL_GRADE_SQL = _canonical_sql("grade")
