"""The cut and grade vocabulary from xlsx workbooks.

Each workbook is parsed by the task that holds its bytes.  The result has the layout
of ``taxonomy_rows``, so that :class:`~catalog_enrich.operators.taxonomy.Vocabulary`
and the other taxonomy functions take the rows of any one workbook.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from catalog_enrich.sources.feeds import MISSING_TEXTS
from catalog_enrich.sources.landing import workbook_sheets

GRADES = "Grades"
#: Headers of the name and synonym columns of cut sheets and of the grade sheet.
CUT_HEADERS = ("Sub-primal", "Known Synonyms")
GRADE_HEADERS = ("Official / Commercial Grade Name", "Common Synonyms & Acronyms")
ROWS_DDL = ("workbook_id bigint, reason string, sheet string, sheet_ord int, row int, name string, "
            "synonyms string")


def vocabulary_rows(content: bytes | None) -> tuple[str | None, list[tuple]]:
    """Why a workbook cannot be used, or None, and its ``(sheet, sheet_ord, row, name, synonyms)`` rows."""
    try:
        sheets = workbook_sheets(bytes(content or b""))
    except Exception:  # whatever is wrong with the file, it is listed as a reject
        return "unreadable", []
    if not any(sheet == GRADES for sheet, _, _ in sheets):
        return "no grade sheet", []
    found = []
    for sheet, place, rows in sheets:
        if sheet != GRADES and not sheet.startswith("Beef"):
            continue
        name_header, synonym_header = GRADE_HEADERS if sheet == GRADES else CUT_HEADERS
        header = rows[0] if rows else []
        if name_header not in header:
            return f"no column {name_header} in {sheet}", []
        columns = [header.index(h) if h in header else None for h in (name_header, synonym_header)]
        for number, cells in enumerate(rows[1:]):
            name, synonyms = (cells[c] if c is not None and c < len(cells) else None for c in columns)
            if name and name not in MISSING_TEXTS:
                found.append((sheet, place, number, name,
                              synonyms if synonyms and synonyms not in MISSING_TEXTS else None))
    return None if found else "no names", found


def read_vocabulary_workbooks(workbooks: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Vocabulary rows of all usable workbooks, and the others with the reason.

    ``workbooks`` has ``workbook_id`` and the file's bytes in ``content``.  Workbooks are
    parsed once, into ``out_dir``.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, content in zip(batch["workbook_id"], batch["content"], strict=True):
                reason, rows = vocabulary_rows(content)
                rows = [(number, None, *row) for row in rows] or [(number, reason, *[None] * 5)]
                yield pd.DataFrame(rows, columns=["workbook_id", "reason", "sheet", "sheet_ord", "row", "name",
                                                  "synonyms"]).astype({"sheet_ord": "Int32", "row": "Int32"})

    workbooks.select("workbook_id", "content").mapInPandas(parse, ROWS_DDL).write.parquet(out_dir)
    parsed = workbooks.sparkSession.read.schema(ROWS_DDL).parquet(out_dir)
    return (parsed.filter("reason is null").drop("reason"),
            parsed.filter("reason is not null").select("workbook_id", "reason"))
