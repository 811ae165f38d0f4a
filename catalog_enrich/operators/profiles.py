"""The built-in vocabulary profile, for runs without a taxonomy workbook.

The profile is expressed as workbook rows (``sheet, sheet_ord, row, name,
synonyms``), so every job that reads a workbook can use it unchanged: build
the rows with :func:`default_taxonomy_rows` and pass them wherever
``taxonomy_rows`` is expected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Chuck cuts in rule priority order (the first cut with a whole-word term
# wins), each with its other accepted terms.
CHUCK_CUTS: list[tuple[str, list[str]]] = [
    ("chuck flap", ["flap"]),
    ("chuck roll", ["roll", "chuck eye roll"]),
    ("clod", ["clod shoulder", "shoulder clod", "shl clod"]),
    ("clod hearts", ["clod heart", "heart of clod"]),
    ("flat iron", ["flatiron", "flat-iron"]),
    ("teres major", ["teres", "shoulder tender"]),
    ("chuck short rib", ["chuck short ribs", "chuck ribs"]),
    ("bone in chuck", ["bone-in chuck", "chuck bone-in", "bi chuck"]),
    ("bone in arm", ["bone-in arm", "arm roast", "arm pot roast", "bi arm"]),
    ("top blade", ["blade steak", "top blade steak"]),
    ("blade meat", ["blade", "chuck blade", "blad"]),
    ("mock tender", ["scotty", "scotch tender", "chuck tender"]),
]

# Canonical grades with the synonyms that map to them.
GRADE_SYNONYMS: list[tuple[str, list[str]]] = [
    ("no grade", ["ungraded", "commercial", "natural/off", "natural", "n/off"]),
    ("prime", ["pr"]),
    ("angus", ["certified angus beef", "cab", "black angus", "ang"]),
    ("creekstone angus", ["creekstone", "creek stone angus"]),
    ("choice", ["ch", "aaa", "aaa grade", "aaa exc"]),
    ("select", ["se", "aa", "aa grade"]),
    ("no roll", ["nr", "n/r"]),
    ("utility", ["ute", "a", "a grade"]),
    ("wagyu", ["kobe", "kobe beef", "japanese wagyu", "american wagyu"]),
]

TAXONOMY_DDL = "sheet string, sheet_ord int, row int, name string, synonyms string"


def default_taxonomy_rows(spark: SparkSession) -> DataFrame:
    """The built-in profile as workbook rows: a ``Beef Chuck`` sheet and a ``Grades`` sheet."""
    rows = [("Beef Chuck", 0, i, name, ", ".join(terms)) for i, (name, terms) in enumerate(CHUCK_CUTS)]
    rows += [("Grades", 1, i, name, ", ".join(terms)) for i, (name, terms) in enumerate(GRADE_SYNONYMS)]
    return spark.createDataFrame(rows, TAXONOMY_DDL)
