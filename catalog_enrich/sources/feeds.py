"""Supplier feed files: manifest, decoding, field splitting, header binding and ingestion.

The landing folder is given as tables: ``feed_files`` (one row per file),
``feed_lines`` (the physical lines of text files, as bytes) and ``sheet_rows``
(cell rows of workbooks).  Every step is a DataFrame job over *all* files at
once: per-file facts (encoding, header, column positions) are small grouped
tables joined back to the lines, so the plan grows with the number of header
layouts, never with the number of files, and no file is read in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from catalog_enrich.functions.text import trim_ws
from catalog_enrich.operators.cleaning import HEADER_ALIASES, STANDARD_COLUMNS, header_target
from catalog_enrich.operators.rules import categorize

TEXT_SEPARATORS = {"csv": ",", "tsv": "\t"}
MANIFEST_EXTENSIONS = ["xlsx", "xls", "csv", "tsv"]
#: Lines per numbering bucket when computing dense row positions (bounds the
#: rows any single window partition sorts, whatever the file size).
POSITION_BUCKET = 1 << 16


# ---- manifest -------------------------------------------------------------------
def file_manifest(feed_files: DataFrame) -> DataFrame:
    """Supported files (extension exactly xlsx, xls, csv or tsv), empty ones included."""
    return (feed_files.filter(F.col("extension").isin(*MANIFEST_EXTENSIONS))
            .select("file_id", "file_name", "extension", "size_bytes", "modified_at", "md5"))


def glob_to_regex(pattern: str) -> str:
    """Java regex for a file-name glob: ``*`` any text, ``?`` one character, rest literal."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("(?s:.*)")
        elif ch == "?":
            out.append("(?s:.)")
        else:
            out.append("\\Q" + ch + "\\E" if ch != "\\" else "\\\\")
    return "^" + "".join(out) + "$"


def newest_file(feed_files: DataFrame, pattern: str = "*.csv") -> DataFrame:
    """The most recently modified file whose name matches ``pattern``; ties go to the smallest path."""
    return (feed_files.filter(F.col("file_name").rlike(glob_to_regex(pattern)))
            .orderBy(F.desc("modified_at"), F.asc("path")).limit(1)
            .select("file_id", "file_name", "modified_at"))


# ---- decoding and splitting ---------------------------------------------------------
def _decode(data: Column) -> Column:
    return F.when(F.col("encoding") == "utf-8", F.decode(data, "UTF-8")).otherwise(F.decode(data, "ISO-8859-1"))


def text_files(feed_files: DataFrame, feed_lines: DataFrame, extensions: list[str] | None = None) -> DataFrame:
    """One row per text feed that has lines: ``file_id, file_name, extension, encoding, header``.

    The encoding is UTF-8 when every line of the file is valid, else Latin-1.  One
    aggregate over the lines finds both it and the header.
    """
    files = (feed_files.filter(F.col("extension").isin(*(extensions or TEXT_SEPARATORS)))
             .select("file_id", "file_name", "extension"))
    facts = feed_lines.groupBy("file_id").agg(
        F.when(F.bool_and(F.is_valid_utf8(F.col("line_bytes").cast("string"))), F.lit("utf-8"))
        .otherwise(F.lit("latin-1")).alias("encoding"),
        F.max(F.when(F.col("line_no") == 1, F.col("line_bytes"))).alias("_first"))
    header = split_fields(_decode(F.col("_first")), F.col("extension"), False)
    return files.join(facts, "file_id").withColumn("header", header).drop("_first")


def decoded_lines(feed_files: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Lines of text feeds, decoded: ``file_id, file_name, extension, line_no, encoding, text``."""
    return feed_lines.join(text_files(feed_files, feed_lines), "file_id").select(
        "file_id", "file_name", "extension", "line_no", "encoding", _decode(F.col("line_bytes")).alias("text"))


def _field_pattern(sep: str) -> str:
    s = "\\t" if sep == "\t" else sep
    return f'{s}("(?:[^"]++|"")*+"(?={s}|$)|[^{s}]*)'


def split_fields(text: Column, extension: Column, empty_as_null: bool = True) -> Column:
    """Fields of a delimited line with double-quote quoting (``""`` is one quote inside quotes).

    Each field is matched together with the separator before it (the line is
    prefixed with one), so empty fields are never lost.  Quotes enclosing a
    whole field are removed.  An empty field becomes null unless
    ``empty_as_null`` is false (header names are kept as written).
    """
    def split(sep: str) -> Column:
        raw = F.regexp_extract_all(F.concat(F.lit(sep), text), F.lit(_field_pattern(sep)), 1)
        return F.transform(raw, lambda f: _unquote(f, empty_as_null))

    expr = None
    for ext, sep in TEXT_SEPARATORS.items():
        cond = extension == F.lit(ext)
        expr = F.when(cond, split(sep)) if expr is None else expr.when(cond, split(sep))
    return expr


def _unquote(field: Column, empty_as_null: bool = True) -> Column:
    quoted = field.rlike(r'(?s)^"(?:[^"]++|"")*+"$')
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value != F.lit(""), value) if empty_as_null else value


def is_blank(text: Column) -> Column:
    return trim_ws(text) == F.lit("")


def parsed_lines(feed_files: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Every csv/tsv line with its fields, its file's header fields and a kept flag.

    Columns: ``file_id, file_name, extension, encoding, line_no, fields,
    field_count, header, header_count, blank, kept``.  A data line is kept when
    it is not blank and has no more fields than the header.
    """
    files = with_layout(text_files(feed_files, feed_lines))
    out = (feed_lines.join(files, "file_id").withColumn("text", _decode(F.col("line_bytes"))).drop("line_bytes")
           .withColumn("fields", split_fields(F.col("text"), F.col("extension")))
           .withColumns({"field_count": F.size("fields").cast("int"),
                         "header_count": F.size("header").cast("int"),
                         "blank": is_blank(F.col("text"))}))
    kept = (F.col("line_no") > 1) & ~F.col("blank") & (F.col("field_count") <= F.col("header_count"))
    return out.withColumn("kept", F.coalesce(kept, F.lit(False)))


def dense_positions(df: DataFrame, key: str, order: str, out: str = "row_number",
                    bucket: int = POSITION_BUCKET) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its ``key`` by ``order``.

    Rows are numbered inside fixed-size buckets of ``order`` (so no window
    partition exceeds ``bucket`` rows even for one huge file), and each bucket
    is shifted by the count of rows in earlier buckets of the same key, taken
    from a small per-bucket count table.
    """
    b = F.floor(F.col(order) / F.lit(bucket)).cast("long")
    df = df.withColumn("_bucket", b)
    counts = df.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    within = F.row_number().over(Window.partitionBy(key, "_bucket").orderBy(order)) - 1
    return (df.withColumn("_within", within).join(offsets, [key, "_bucket"])
            .withColumn(out, (F.col("_off") + F.col("_within")).cast("long"))
            .drop("_bucket", "_within", "_off"))


def kept_text_rows(feed_files: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Kept csv/tsv data lines with their dense 0-based ``row_number`` per file."""
    kept = parsed_lines(feed_files, feed_lines).filter(F.col("kept"))
    return dense_positions(kept, "file_id", "line_no")


def parsed_rows(feed_files: DataFrame, feed_lines: DataFrame, sheet_rows: DataFrame,
                parsed: DataFrame | None = None) -> DataFrame:
    """Every parsed data row of every supported file, with a dense 0-based ``row_number``.

    Text lines (kept ones) and workbook data rows are numbered together per
    file by physical position (``line_no``; the sheet row for workbooks).
    ``parsed`` may pass in :func:`parsed_lines` already computed.
    """
    parsed = parsed if parsed is not None else parsed_lines(feed_files, feed_lines)
    text = parsed.filter(F.col("kept")).select(
        "file_id", "file_name", "line_no", "fields", "header", *LAYOUT_COLUMNS)
    sheets = xlsx_rows(feed_files, sheet_rows).select(
        "file_id", "file_name", "line_no", "fields", "header", *LAYOUT_COLUMNS)
    return dense_positions(text.unionByName(sheets), "file_id", "line_no")


# ---- text scans -------------------------------------------------------------------
def _long_cells(rows: DataFrame, extra: list[str]) -> DataFrame:
    cells = F.transform(F.col("header"), lambda h, i: F.struct(
        h.alias("column"), F.try_element_at(F.col("fields"), (i + 1).cast("int")).alias("value")))
    return (rows.select(*extra, F.explode(cells).alias("_c"))
            .select(*extra, "_c.column", "_c.value"))


def scan_text(feed_files: DataFrame, feed_lines: DataFrame, extension: str) -> DataFrame:
    """Header-bound cells of UTF-8 files of one extension: ``file_id, row_number, column, value``."""
    rows = kept_text_rows(feed_files.filter(F.col("extension") == extension), feed_lines)
    rows = rows.filter(F.col("encoding") == "utf-8")
    return _long_cells(rows, ["file_id", "row_number"])


def scan_encoding_fallback(feed_files: DataFrame, feed_lines: DataFrame) -> DataFrame:
    return decoded_lines(feed_files, feed_lines).select("file_id", "line_no", "encoding", "text")


def scan_bad_lines(feed_files: DataFrame, feed_lines: DataFrame,
                   parsed: DataFrame | None = None) -> DataFrame:
    """Non-blank data lines with more fields than their file's header (the quarantine)."""
    lines = parsed if parsed is not None else parsed_lines(feed_files, feed_lines)
    return (lines.filter((F.col("line_no") > 1) & ~F.col("blank")
                         & (F.col("field_count") > F.col("header_count")))
            .select("file_id", "line_no", "field_count", "header_count"))


# ---- workbooks ----------------------------------------------------------------------
def first_sheet_rows(feed_files: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Rows of the first sheet of every xlsx workbook, with the file name."""
    files = feed_files.filter(F.col("extension") == "xlsx").select("file_id", "file_name")
    return sheet_rows.filter(F.col("sheet_ord") == 0).join(files, "file_id")


def _sheet_header(cells: Column) -> Column:
    return F.transform(cells, lambda c, i: F.coalesce(c, F.concat(F.lit("Unnamed: "), i.cast("string"))))


def xlsx_rows(feed_files: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Data rows of first sheets with ``header`` (null cells named ``Unnamed: k``) and ``fields``."""
    rows = first_sheet_rows(feed_files, sheet_rows)
    headers = with_layout(rows.filter(F.col("row_index") == 0).select(
        "file_id", _sheet_header(F.col("cells")).alias("header")))
    data = rows.filter(F.col("row_index") > 0)
    return (data.join(headers, "file_id")
            .select("file_id", "file_name", "sheet_name", F.col("row_index").cast("long").alias("line_no"),
                    (F.col("row_index") - 1).cast("long").alias("row_number"),
                    F.col("cells").alias("fields"), "header", *LAYOUT_COLUMNS))


def scan_xlsx(feed_files: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    return _long_cells(xlsx_rows(feed_files, sheet_rows), ["file_id", "sheet_name", "row_number"])


# ---- headers -----------------------------------------------------------------------------
def file_headers(feed_files: DataFrame, feed_lines: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """One row per file with a header: ``file_id, header`` (array of header fields as written)."""
    text = text_files(feed_files, feed_lines).filter("header is not null").select("file_id", "header")
    sheets = (first_sheet_rows(feed_files, sheet_rows).filter(F.col("row_index") == 0)
              .select("file_id", F.col("cells").alias("header")))
    return text.unionByName(sheets)


def normalize_columns(feed_files: DataFrame, feed_lines: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Each header field of each file mapped to its standard column name, or kept as written."""
    h = file_headers(feed_files, feed_lines, sheet_rows)
    cells = h.select("file_id", F.posexplode("header").alias("position", "header"))
    named = F.coalesce(F.col("header"), F.concat(F.lit("Unnamed: "), F.col("position").cast("string")))
    return cells.select("file_id", F.col("position").cast("int").alias("position"), "header",
                        F.when(F.col("header").isNull(), named)
                        .otherwise(header_target(F.col("header"))).alias("column_name"))


def _standard_positions(header: Column) -> dict[str, Column]:
    """For each standard column, the 1-based positions of the headers mapping to it, left to right."""
    idx = F.sequence(F.lit(1), F.greatest(F.size(header), F.lit(1)))
    def maps_to(target: str):
        return lambda i: F.coalesce(header_target(F.try_element_at(header, i)) == F.lit(target),
                                    F.lit(False))

    return {target: F.filter(idx, maps_to(target)) for target in STANDARD_COLUMNS}


def ensure_columns(feed_files: DataFrame, feed_lines: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Per file with a header, the standard columns no header maps to (added as null on ingest)."""
    h = file_headers(feed_files, feed_lines, sheet_rows)
    pos = _standard_positions(F.col("header"))
    missing = F.array_compact(F.array(*[
        F.when(F.size(pos[t]) == 0, F.lit(t)) for t in STANDARD_COLUMNS]))
    return h.select("file_id", F.explode(missing).alias("column_name"))


# ---- ingestion -------------------------------------------------------------------------------
LAYOUT_COLUMNS = ["pos_" + t for t in STANDARD_COLUMNS] + ["extra_columns"]


def with_layout(headers: DataFrame) -> DataFrame:
    """Add a file's column layout to its header row (computed once per file, not per data row).

    ``pos_<standard column>``: 1-based positions of the headers mapping to it,
    left to right.  ``extra_columns``: the other headers as ``(key, pos)``,
    keyed by the trimmed header (``Unnamed: k`` when empty).  A header that
    occurs again gets a number, as in ``Qty``, ``Qty.1``.
    """
    pos = _standard_positions(F.col("header"))
    aliases = [a for t in STANDARD_COLUMNS for a in HEADER_ALIASES[t]]
    entries = F.transform(F.col("header"), lambda h, i: F.struct(
        F.coalesce(F.nullif(trim_ws(h), F.lit("")),
                   F.concat(F.lit("Unnamed: "), i.cast("string"))).alias("key"),
        (i + 1).cast("int").alias("pos")))
    entries = F.filter(entries, lambda e: ~F.lower(e["key"]).isin(*aliases))
    keys = F.transform(entries, lambda e: e["key"])

    def numbered(e: Column, i: Column) -> Column:
        times = F.size(F.filter(keys, lambda k, j: (k == e["key"]) & (j < i)))
        name = F.concat(e["key"], F.lit("."), times.cast("string"))
        # A header may already be called like the numbered name; its position tells them apart.
        name = F.when(F.array_contains(keys, name), F.concat(name, F.lit("."), e["pos"].cast("string"))).otherwise(name)
        return F.struct(F.when(times == 0, e["key"]).otherwise(name).alias("key"), e["pos"].alias("pos"))

    cols = {"pos_" + t: pos[t] for t in STANDARD_COLUMNS}
    cols["extra_columns"] = F.transform(entries, numbered)
    return headers.withColumns(cols)


#: Texts that stand for a missing value in supplier files, exactly as written.
MISSING_TEXTS = ("#N/A", "#N/A N/A", "#NA", "N/A", "n/a", "NA", "<NA>", "NULL", "null", "None", "NaN", "nan", "-NaN",
                 "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN")


def bind_columns(rows: DataFrame) -> DataFrame:
    """Standard columns by the file's layout (first non-null on collisions), trimmed; extras as a map.

    Texts that stand for a missing value are null.
    """
    rows = rows.withColumn("fields", F.transform("fields", lambda f: F.when(~f.isin(*MISSING_TEXTS), f)))

    def first_value(positions: Column) -> Column:
        vals = F.transform(positions, lambda i: F.try_element_at(F.col("fields"), i))
        return F.try_element_at(F.filter(vals, lambda v: v.isNotNull()), F.lit(1))

    cols = {t: trim_ws(first_value(F.col("pos_" + t))) for t in STANDARD_COLUMNS}
    extras = F.map_from_entries(F.transform(F.col("extra_columns"), lambda e: F.struct(
        e["key"].alias("key"), trim_ws(F.try_element_at(F.col("fields"), e["pos"])).alias("value"))))
    return rows.withColumns({**cols, "extras": extras})


STAGED_COLUMNS = ["source_filename", "row_number", "product_code", "product_description",
                  "category_description"]


def staged_rows(feed_files: DataFrame, feed_lines: DataFrame, sheet_rows: DataFrame,
                parsed: DataFrame | None = None) -> DataFrame:
    """Cleaned, categorized rows of every supported file with lineage and pass-through extras."""
    bound = bind_columns(parsed_rows(feed_files, feed_lines, sheet_rows, parsed))
    staged = bound.select(F.col("file_name").alias("source_filename"), "row_number",
                          *STANDARD_COLUMNS, "extras", "file_id", "line_no")
    return categorize(staged)


def ingest_rejects(feed_files: DataFrame, feed_lines: DataFrame, sheet_rows: DataFrame,
                   parsed: DataFrame | None = None) -> DataFrame:
    """Files ingestion skips, with the reason: unsupported, empty or unreadable."""
    files = feed_files.filter(F.col("extension").isin(*MANIFEST_EXTENSIONS)).select(
        "file_id", "file_name", "extension")
    parsed = parsed if parsed is not None else parsed_lines(feed_files, feed_lines)
    text = parsed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.count_if("kept").alias("_kept"))
    sheet = first_sheet_rows(feed_files, sheet_rows).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("row_index") > 0).alias("_data"))
    j = files.join(text, "file_id", "left").join(sheet, "file_id", "left")
    ext = F.col("extension")
    reason = (F.when(ext == "xls", F.lit("unsupported"))
              .when(ext.isin("csv", "tsv") & (F.coalesce(F.col("_kept"), F.lit(0)) == 0), F.lit("empty"))
              .when((ext == "xlsx") & (F.coalesce(F.col("_rows"), F.lit(0)) == 0), F.lit("unreadable"))
              .when((ext == "xlsx") & (F.coalesce(F.col("_data"), F.lit(0)) == 0), F.lit("empty")))
    return j.select("file_id", "file_name", reason.alias("reason")).where(F.col("reason").isNotNull())


def rejects_from_staged(feed_files: DataFrame, staged: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """:func:`ingest_rejects` computed from already staged rows (no second parse of the lines).

    A csv/tsv file is empty exactly when it staged no row; workbooks are told
    apart by their first sheet's rows.
    """
    files = feed_files.filter(F.col("extension").isin(*MANIFEST_EXTENSIONS)).select(
        "file_id", "file_name", "extension")
    staged_n = staged.groupBy("file_id").agg(F.count(F.lit(1)).alias("_staged"))
    sheet = first_sheet_rows(feed_files, sheet_rows).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("row_index") > 0).alias("_data"))
    j = files.join(staged_n, "file_id", "left").join(sheet, "file_id", "left")
    ext = F.col("extension")
    reason = (F.when(ext == "xls", F.lit("unsupported"))
              .when(ext.isin("csv", "tsv") & F.col("_staged").isNull(), F.lit("empty"))
              .when((ext == "xlsx") & (F.coalesce(F.col("_rows"), F.lit(0)) == 0), F.lit("unreadable"))
              .when((ext == "xlsx") & (F.coalesce(F.col("_data"), F.lit(0)) == 0), F.lit("empty")))
    return j.select("file_id", "file_name", reason.alias("reason")).where(F.col("reason").isNotNull())


def add_lineage(feed_files: DataFrame, feed_lines: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Parsed rows with their file name and dense 0-based position within the file."""
    return parsed_rows(feed_files, feed_lines, sheet_rows).select(
        "file_id", "line_no", F.col("file_name").alias("source_filename"), "row_number")


# Reference SQL (DuckDB dialect, tables as views under their names).
FILE_MANIFEST_SQL = """
SELECT file_id, file_name, extension, size_bytes, modified_at, md5
FROM feed_files WHERE extension IN ('xlsx', 'xls', 'csv', 'tsv')
"""

NEWEST_FILE_SQL = """
SELECT file_id, file_name, modified_at FROM feed_files
WHERE file_name GLOB '*.csv'
ORDER BY modified_at DESC, path ASC LIMIT 1
"""
