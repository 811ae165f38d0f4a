"""Supplier files whose quoted fields may run over several lines.

Where a record ends depends on all quotes before it, so each file is split into
records by the task that holds its bytes.  Binding columns, cleaning and
categories are then the same DataFrame steps as for other feeds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_enrich.operators.cleaning import STANDARD_COLUMNS
from catalog_enrich.operators.rules import categorize
from catalog_enrich.plans.ingest import IngestResult
from catalog_enrich.sources.feeds import TEXT_SEPARATORS, bind_columns, with_layout

BYTE_ORDER_MARK = b"\xef\xbb\xbf"
#: Records that a task hands on at a time.
RECORDS_AT_ONCE = 4096
RECORDS_DDL = ("file_id bigint, file_name string, record bigint, row_number bigint, header_count int, "
               "fields array<string>")


class OpenQuote(ValueError):
    """A file ends inside a quoted field."""


def decode(content: bytes) -> str:
    """The text of a file: UTF-8, or all of it Latin-1 if that is not valid."""
    content = content.removeprefix(BYTE_ORDER_MARK)
    try:
        return content.decode("utf-8")
    except UnicodeDecodeError:
        return content.decode("latin-1")


def read_records(text: str, separator: str) -> Iterator[list[str]]:
    """Fields of every record that is not blank.

    A quote at the start of a field encloses it, elsewhere it is a character like
    any other.  Records end at LF, CRLF or CR.
    """
    plain = rf"[^{separator}\r\n]*+"
    field = re.compile(rf'(?:"((?:[^"]++|"")*+)"({plain})|(?!")({plain}))({separator}|\r\n|\r|\n|\Z)')
    fields: list[str] = []
    at = 0
    while at < len(text) or fields:
        found = field.match(text, at)
        if found is None:
            raise OpenQuote
        quoted, rest, bare, end = found.groups()
        fields.append(bare if quoted is None else quoted.replace('""', '"') + rest)
        at = found.end()
        if end != separator:
            if len(fields) > 1 or quoted is not None or bare.strip(" "):
                yield fields
            fields = []


def file_records(text: str, separator: str) -> Iterator[tuple[int, int | None, int, list[str | None]]]:
    """``(record, row_number, header_count, fields)``: the header is record 0; over-long records have no row number."""
    for _ in read_records(text, separator):
        pass  # An open quote shows at the end only; such a file gives nothing at all.
    records = read_records(text, separator)
    header = next(records, None)
    if header is None:
        return
    yield 0, None, len(header), header
    kept = 0
    for number, fields in enumerate(records, 1):
        fits = len(fields) <= len(header)
        yield number, kept if fits else None, len(header), [f or None for f in fields]
        kept += fits


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["file_id", "file_name", "record", "row_number", "header_count", "fields"]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=columns).astype({"record": "Int64", "row_number": "Int64",
                                                           "header_count": "Int32"})

    for batch in batches:
        for file_id, name, extension, content in batch.itertuples(index=False):
            rows: list[tuple] = []
            try:
                for record in file_records(decode(bytes(content or b"")), TEXT_SEPARATORS[extension]):
                    rows.append((file_id, name, *record))
                    if len(rows) == RECORDS_AT_ONCE:
                        yield frame(rows)
                        rows = []
            except OpenQuote:
                rows = [(file_id, name, None, None, None, None)]
            yield frame(rows)


def stage_records(files: DataFrame, records: DataFrame, out_dir: str) -> IngestResult:
    """Bind, clean and write the ``records`` (columns of :data:`RECORDS_DDL`) of ``files``.

    Writes ``staged`` rows with all pass-through columns, ``rejects`` (files without
    rows: unsupported, unreadable or empty) and the ``quarantine`` of records longer
    than their header below ``out_dir``.
    """
    session = records.sparkSession
    known = F.col("extension").isin(*TEXT_SEPARATORS)
    headers = with_layout(records.filter("record = 0").select("file_id", F.col("fields").alias("header")))
    rows = records.filter("row_number is not null").join(headers, "file_id")
    staged = categorize(bind_columns(rows).select(
        "file_id", F.col("file_name").alias("source_filename"), "row_number", *STANDARD_COLUMNS, "extras"))
    staged.write.parquet(f"{out_dir}/staged")
    records.filter("record > 0 and row_number is null").select(
        "file_id", "file_name", "record", F.size("fields").alias("field_count"), "header_count", "fields").write.parquet(
        f"{out_dir}/quarantine")

    seen = records.groupBy("file_id").agg(F.count("row_number").alias("rows"),
                                          F.bool_or(F.col("record").isNull()).alias("unreadable"))
    reason = F.when(~known | known.isNull(), "unsupported").when(F.col("unreadable"), "unreadable").otherwise("empty")
    (files.select("file_id", "file_name", "extension").join(seen, "file_id", "left")
     .filter("coalesce(rows, 0) = 0").select("file_id", "file_name", reason.alias("reason"))
     .write.parquet(f"{out_dir}/rejects"))
    return IngestResult(*(session.read.parquet(f"{out_dir}/{name}") for name in ("staged", "rejects", "quarantine")))


def ingest_raw_feeds(raw_feeds: DataFrame, out_dir: str) -> IngestResult:
    """Stage the records of whole files: ``file_id, file_name, extension, content``."""
    known = F.col("extension").isin(*TEXT_SEPARATORS)
    raw_feeds.filter(known).select("file_id", "file_name", "extension", "content").mapInPandas(
        _parse, RECORDS_DDL).write.parquet(f"{out_dir}/records")
    return stage_records(raw_feeds, raw_feeds.sparkSession.read.schema(RECORDS_DDL).parquet(f"{out_dir}/records"), out_dir)
