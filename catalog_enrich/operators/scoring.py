"""Confidence scoring of extracted attributes against the vocabulary.

Scores are kept in integer points (start 50, +30 canonical cut, +10 known
grade, +5 valid unit, +5 when any of cut, grade or size is present), capped at
100 and divided by 100 at the end, so no floating-point sum drifts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Units accepted by the score (case-sensitive).
VALID_UNITS = ["oz", "lb", "#", "g", "kg", "in", "inch", "inches"]
BASE_POINTS = 50
REVIEW_BELOW_POINTS = 60


def _present(text: Column) -> Column:
    return text.isNotNull() & (text != F.lit(""))


def score_columns(vocab, primal: Column | str, subprimal: Column, grade: Column, size: Column, size_uom: Column,
                  canonical: tuple[Column, Column] | None = None) -> dict[str, Column]:
    """Column expressions for a scored record.

    Most of them need the ``canonical`` cut and grade, which are looked up in the vocabulary.  A caller
    that has both as columns hands them over, so that a row looks them up only once.

    Returns ``subprimal`` and ``grade`` (canonical when valid, else as given),
    ``points``, ``confidence``, ``needs_review`` and the per-check flags
    ``cut_invalid``, ``grade_invalid``, ``unit_invalid``.
    """
    cut_canon, grade_canon = canonical or (vocab.canonical_cut_expr(subprimal, primal), vocab.canonical_grade_expr(grade))
    cut_present, grade_present, unit_present = _present(subprimal), _present(grade), _present(size_uom)
    size_present = size.isNotNull() & (size != F.lit(0.0))
    cut_valid = cut_present & cut_canon.isNotNull()
    grade_valid = grade_present & grade_canon.isNotNull()
    unit_valid = unit_present & size_uom.isin(*VALID_UNITS)
    points = (F.lit(BASE_POINTS)
              + F.when(cut_valid, 30).otherwise(0)
              + F.when(grade_valid, 10).otherwise(0)
              + F.when(unit_valid, 5).otherwise(0)
              + F.when(cut_present | grade_present | size_present, 5).otherwise(0))
    cut_invalid = cut_present & ~cut_valid
    grade_invalid = grade_present & ~grade_valid
    unit_invalid = unit_present & ~unit_valid
    return {
        "subprimal": F.when(cut_valid, cut_canon).otherwise(subprimal),
        "grade": F.when(grade_valid, grade_canon).otherwise(grade),
        "points": points,
        "confidence": (F.least(points, F.lit(100)) / F.lit(100)).cast("double"),
        "needs_review": cut_invalid | grade_invalid | unit_invalid | (points < REVIEW_BELOW_POINTS),
        "cut_invalid": cut_invalid,
        "grade_invalid": grade_invalid,
        "unit_invalid": unit_invalid,
    }


def _score_sql() -> str:
    from catalog_enrich.functions.replies import _PARSED
    from catalog_enrich.operators.taxonomy import REPLY_VOCABULARY_CTES

    units = ", ".join(f"'{u}'" for u in VALID_UNITS)
    return _PARSED + REPLY_VOCABULARY_CTES + f"""
, s AS (
  SELECT o.*, c.canon AS cut_canon, g.canon AS grade_canon,
         coalesce(o.subprimal <> '', false) AS cut_present,
         coalesce(o.grade <> '', false) AS grade_present,
         coalesce(o.size_uom <> '', false) AS unit_present,
         coalesce(o.size <> 0, false) AS size_present
  FROM ok o LEFT JOIN cuts c ON lower(o.subprimal) = c.canon
            LEFT JOIN gterms g ON lower(o.grade) = g.term
  WHERE o.context IN ('Beef Chuck', 'Chuck')),
pts AS (
  SELECT *, 50 + CASE WHEN cut_present AND cut_canon IS NOT NULL THEN 30 ELSE 0 END
            + CASE WHEN grade_present AND grade_canon IS NOT NULL THEN 10 ELSE 0 END
            + CASE WHEN unit_present AND size_uom IN ({units}) THEN 5 ELSE 0 END
            + CASE WHEN cut_present OR grade_present OR size_present THEN 5 ELSE 0 END AS points
  FROM s)
SELECT reply_id,
  CASE WHEN cut_present AND cut_canon IS NOT NULL THEN cut_canon ELSE subprimal END AS subprimal,
  CASE WHEN grade_present AND grade_canon IS NOT NULL THEN grade_canon ELSE grade END AS grade,
  size, size_uom, least(points, 100) / 100.0 AS confidence,
  (cut_present AND cut_canon IS NULL) OR (grade_present AND grade_canon IS NULL)
    OR (unit_present AND size_uom NOT IN ({units})) OR points < 60 AS needs_review
FROM pts
"""


# Reference SQL (DuckDB dialect) for scoring the parsed chuck replies; the test
# suite compares the scoring job with it.
SCORE_CONFIDENCE_SQL = _score_sql()
