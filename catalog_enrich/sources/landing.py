"""Reading a real landing folder into the feed tables.

``read_landing_folder`` lists a folder (not recursively) and returns the three
tables the ingestion jobs consume: ``feed_files`` (one row per file, with size,
modification time and MD5), ``feed_lines`` (the raw bytes of every line of text
files) and ``sheet_rows`` (the cell rows of xlsx workbooks).

Contents are read with the ``binaryFile`` source, so every file is loaded by
one task on some executor; lines are split and workbooks parsed there with
``mapInPandas`` (``zipfile`` and ``xml.etree`` from the standard library — no
spreadsheet package is needed).  The file list itself comes from the file
system listing, so empty files are listed too.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TEXT_EXTENSIONS = ("csv", "tsv", "txt", "CSV", "TSV", "TXT")
FILES_DDL = ("file_id bigint, path string, file_name string, extension string, size_bytes bigint, "
             "modified_at timestamp, md5 string")
LINES_DDL = "file_id bigint, line_no bigint, line_bytes binary"
SHEETS_DDL = "file_id bigint, sheet_name string, sheet_ord int, row_index int, cells array<string>"


def list_folder(spark: SparkSession, folder: str) -> list[tuple[str, str, int, int]]:
    """(path, name, size, mtime ms) of the regular files directly in ``folder``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for st in fs.listStatus(p):
        if st.isFile():
            path = st.getPath()
            out.append((path.toString(), path.getName(), int(st.getLen()), int(st.getModificationTime())))
    return sorted(out)


def file_id_of(path_col):
    return F.abs(F.xxhash64(path_col))


def split_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Physical lines of each file's bytes: split on LF, a trailing CR dropped, no final empty line."""
    for pdf in batches:
        ids, nums, data = [], [], []
        for fid, content in zip(pdf["file_id"], pdf["content"]):
            raw = bytes(content) if content is not None else b""
            parts = raw.split(b"\n")
            if parts and parts[-1] == b"":
                parts.pop()
            for i, line in enumerate(parts, start=1):
                ids.append(fid)
                nums.append(i)
                data.append(line[:-1] if line.endswith(b"\r") else line)
        yield pd.DataFrame({"file_id": ids, "line_no": nums, "line_bytes": data})


def _col_index(ref: str) -> int:
    letters = "".join(ch for ch in ref if ch.isalpha())
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def workbook_sheets(content: bytes) -> list[tuple[str, int, list[list[str | None]]]]:
    """(sheet_name, sheet_ord, non-empty rows of cells) for every sheet of an xlsx workbook."""
    import io
    import posixpath
    import xml.etree.ElementTree as ET
    import zipfile

    ns = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
          "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
          "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
    out = []
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", ns):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{ns['m']}}}t")))
        rels = {}
        if "xl/_rels/workbook.xml.rels" in names:
            for rel in ET.fromstring(z.read("xl/_rels/workbook.xml.rels")).findall("p:Relationship", ns):
                target = rel.get("Target")
                target = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
                    posixpath.join("xl", target))
                rels[rel.get("Id")] = target
        book = ET.fromstring(z.read("xl/workbook.xml"))
        for ord_, sheet in enumerate(book.findall("m:sheets/m:sheet", ns)):
            target = rels.get(sheet.get(f"{{{ns['r']}}}id"))
            if target is None or target not in names:
                continue
            root = ET.fromstring(z.read(target))
            rows: list[list[str | None]] = []
            for row in root.findall("m:sheetData/m:row", ns):
                cells: dict[int, str | None] = {}
                for pos, c in enumerate(row.findall("m:c", ns)):
                    col = _col_index(c.get("r")) if c.get("r") else pos
                    kind = c.get("t")
                    v = c.find("m:v", ns)
                    if kind == "inlineStr":
                        node = c.find("m:is", ns)
                        text = None if node is None else "".join(
                            t.text or "" for t in node.iter(f"{{{ns['m']}}}t"))
                    elif v is None or v.text is None:
                        text = None
                    elif kind == "s":
                        text = shared[int(v.text)]
                    else:
                        text = v.text
                    cells[col] = text
                if not any(val is not None for val in cells.values()):
                    continue
                width = max(k for k, val in cells.items() if val is not None) + 1
                rows.append([cells.get(i) for i in range(width)])
            out.append((sheet.get("name"), ord_, rows))
    return out


def workbook_rows(content: bytes) -> list[tuple[str, int, int, list[str | None]]]:
    """(sheet_name, sheet_ord, row_index, cells) for every non-empty row of an xlsx workbook."""
    return [(name, ord_, index, cells) for name, ord_, rows in workbook_sheets(content)
            for index, cells in enumerate(rows)]


def parse_workbooks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cell rows of each workbook; a file that is not a readable workbook yields no rows."""
    for pdf in batches:
        rows = []
        for fid, content in zip(pdf["file_id"], pdf["content"]):
            try:
                for name, ord_, idx, cells in workbook_rows(bytes(content)):
                    rows.append((fid, name, ord_, idx, cells))
            except Exception:  # unreadable workbook: listed as a reject by ingestion
                continue
        yield pd.DataFrame(rows, columns=["file_id", "sheet_name", "sheet_ord", "row_index", "cells"])


def read_landing_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(feed_files, feed_lines, sheet_rows)`` for the files directly inside ``folder``."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    listing = list_folder(spark, folder)
    files = spark.createDataFrame(
        listing, "path string, file_name string, size_bytes bigint, mtime long")
    ext = F.when(F.instr("file_name", ".") > 0,
                 F.regexp_extract("file_name", r"\.([^.]*)$", 1)).otherwise(F.lit(""))
    content = (spark.read.format("binaryFile").load(folder)
               .select(F.col("path"), "content"))
    # Hash where the bytes are read; only (path, md5) meets the listing.
    hashes = content.select("path", F.md5("content").alias("md5"))
    empty_md5 = F.md5(F.lit(b"").cast("binary"))
    feed_files = files.join(hashes, "path", "left").select(
        file_id_of(F.col("path")).alias("file_id"), "path", "file_name", ext.alias("extension"),
        "size_bytes", F.timestamp_millis("mtime").alias("modified_at"),
        F.coalesce(F.col("md5"), empty_md5).alias("md5"))
    # Each parse reads only its own files (the glob filter is applied while listing).
    text = (spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.{" + ",".join(TEXT_EXTENSIONS) + "}").load(folder)
            .select(file_id_of(F.col("path")).alias("file_id"), "content"))
    feed_lines = text.mapInPandas(split_lines, LINES_DDL)
    books = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
             .select(file_id_of(F.col("path")).alias("file_id"), "content"))
    sheet_rows = books.mapInPandas(parse_workbooks, SHEETS_DDL)
    return feed_files, feed_lines, sheet_rows
