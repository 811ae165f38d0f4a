"""Large supplier files, each read by many tasks.

Where a record ends depends on all quotes before it, which a task that reads one
range of a file has not seen.  So every task numbers the records of its range
twice: as if the range began outside quotes, and as if it began inside.  What was
true follows from the ranges before it, one small row each.  No task holds a
whole file, unless the file is a single record or has no line feed at all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalog_enrich.plans.ingest import IngestResult
from catalog_enrich.sources.feeds import POSITION_BUCKET, TEXT_SEPARATORS
from catalog_enrich.sources.landing import file_id_of, list_folder
from catalog_enrich.sources.raw_feeds import BYTE_ORDER_MARK, read_records, stage_records

LINES_DDL = ("file_name string, extension string, start bigint, line bigint, value binary, "
             "record_outside bigint, whole_outside boolean, open_outside boolean, "
             "record_inside bigint, whole_inside boolean, open_inside boolean")
FIELDS_DDL = "file_name string, record bigint, part bigint, fields array<string>"
RANGES_DDL = "file_name string, start bigint, inside boolean, before bigint, latin boolean, unreadable boolean"


class QuoteScanner:
    """Tells whether a line ends inside a quoted field."""

    def __init__(self, separator: str):
        sep = separator.encode()
        quoted = rb'"(?:[^"]++|"")*+"'
        self.closed = re.compile(quoted)
        self.fields = re.compile(rb"(?:(?:" + quoted + rb"|(?!\"))[^" + sep + rb"\r]*+[" + sep + rb"\r])*+")

    def ends_inside(self, line: bytes, inside: bool) -> bool:
        if b'"' not in line:
            return inside
        if inside:
            line = b'"' + line  # The field goes on as if it had been opened here.
        rest = self.fields.match(line).end()
        return line.startswith(b'"', rest) and self.closed.match(line, rest) is None


def _number_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number the records of each range under both assumptions; the lines of a range arrive in order."""
    scanners = {extension: QuoteScanner(separator) for extension, separator in TEXT_SEPARATORS.items()}
    current, line_no, record, inside = None, 0, [0, 0], [False, True]
    for batch in batches:
        rows = []
        for name, extension, start, value in batch.itertuples(index=False):
            if current != (name, start):
                current, line_no, record, inside = (name, start), 0, [0, 0], [False, True]
            if start == line_no == 0:
                value = bytes(value).removeprefix(BYTE_ORDER_MARK)
            row = [name, extension, start, line_no, value]
            for i in (0, 1):
                began = inside[i]
                record[i] += not began
                inside[i] = scanners[extension].ends_inside(bytes(value), began)
                row += [record[i], not began and not inside[i], inside[i]]
            rows.append(row)
            line_no += 1
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in LINES_DDL.split(", ")])


def _follow_ranges(ranges: pd.DataFrame) -> pd.DataFrame:
    """From the ranges of one file: how each begins, and how many records began before it."""
    inside, before, rows = False, 0, []
    for r in ranges.sort_values("start").itertuples():
        rows.append((r.file_name, r.start, inside, before))
        before += r.records_inside if inside else r.records_outside
        inside = r.open_inside if inside else r.open_outside
    found = pd.DataFrame(rows, columns=["file_name", "start", "inside", "before"])
    return found.assign(latin=not ranges["utf8"].all(), unreadable=inside)


def _split_fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(name, record, part, fields)
                for name, extension, record, text in batch.itertuples(index=False)
                for part, fields in enumerate(read_records(text, TEXT_SEPARATORS[extension]))]
        yield pd.DataFrame(rows, columns=["file_name", "record", "part", "fields"])


def _with_positions(records: DataFrame) -> DataFrame:
    """Number the records of a file from its header, 0, and those that fit the header from 0 again.

    Numbers are counted inside buckets and shifted by the counts of earlier buckets,
    so that no task sorts a whole file.
    """
    order = F.struct("record", "part")
    headers = records.groupBy("file_name").agg(F.min(order).alias("first"), F.min_by(F.size("fields"), order).alias("header_count"))
    records = records.join(headers, "file_name").withColumns({
        "bucket": F.floor(F.col("record") / POSITION_BUCKET),
        "fits": ((order > F.col("first")) & (F.size("fields") <= F.col("header_count"))).cast("long")})
    earlier = Window.partitionBy("file_name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = records.groupBy("file_name", "bucket").agg(F.count("*").alias("n"), F.sum("fits").alias("n_fits")).select(
        "file_name", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("all_before"),
        F.coalesce(F.sum("n_fits").over(earlier), F.lit(0)).alias("fits_before"))
    within = Window.partitionBy("file_name", "bucket").orderBy("record", "part").rowsBetween(Window.unboundedPreceding, 0)
    numbered = records.withColumns({"at": F.count("*").over(within) - 1, "fit_at": F.sum("fits").over(within) - 1})
    return numbered.join(counts, ["file_name", "bucket"]).select(
        "file_name", (F.col("all_before") + F.col("at")).alias("record"),
        F.when(F.col("fits") == 1, F.col("fits_before") + F.col("fit_at")).alias("row_number"), "header_count", "fields")


def read_split_files(spark: SparkSession, folder: str, work_dir: str) -> DataFrame:
    """Records of the csv and tsv files in ``folder``: ``file_name, record, row_number, header_count, fields``.

    Record 0 is the header; records longer than it have no row number.  A file that
    ends inside a quote gives one row without a record.  Numbered lines are written
    below ``work_dir`` once, so that all later steps see the same ranges.
    """
    extension = F.regexp_extract("_metadata.file_name", r"\.([^.]*)$", 1)
    source = spark.read.option("pathGlobFilter", "*.{" + ",".join(TEXT_SEPARATORS) + "}").text(folder, lineSep="\n")
    # The reader gives names as in addresses, where other characters than a plus are encoded.
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    (source.select(name.alias("file_name"), extension.alias("extension"),
                   F.col("_metadata.file_block_start").alias("start"), F.col("value").cast("binary").alias("value"))
     .mapInPandas(_number_records, LINES_DDL).write.parquet(f"{work_dir}/lines"))
    lines = spark.read.schema(LINES_DDL).parquet(f"{work_dir}/lines")

    (lines.groupBy("file_name", "start").agg(
        F.max("record_outside").alias("records_outside"), F.max("record_inside").alias("records_inside"),
        F.max_by("open_outside", "line").alias("open_outside"), F.max_by("open_inside", "line").alias("open_inside"),
        F.bool_and(F.is_valid_utf8(F.col("value").cast("string"))).alias("utf8"))
     .groupBy("file_name").applyInPandas(_follow_ranges, RANGES_DDL).write.parquet(f"{work_dir}/ranges"))
    ranges = spark.read.schema(RANGES_DDL).parquet(f"{work_dir}/ranges")

    def as_begun(name: str) -> Column:
        return F.when(F.col("inside"), F.col(f"{name}_inside")).otherwise(F.col(f"{name}_outside"))

    text = F.when(F.col("latin"), F.decode("value", "ISO-8859-1")).otherwise(F.col("value").cast("string"))
    known = lines.join(ranges.filter("not unreadable"), ["file_name", "start"]).select(
        "file_name", "extension", "start", "line", (F.col("before") + as_begun("record")).alias("record"),
        as_begun("whole").alias("whole"), text.alias("text"))
    # Only records over several lines have to be put together.
    pieces = F.array_sort(F.collect_list(F.struct("start", "line", "text")))
    joined = known.filter("not whole").groupBy("file_name", "extension", "record").agg(
        F.array_join(F.transform(pieces, lambda piece: piece["text"]), "\n").alias("text"))
    texts = known.filter("whole").select("file_name", "extension", "record", "text").unionByName(joined)
    texts.mapInPandas(_split_fields, FIELDS_DDL).write.parquet(f"{work_dir}/fields")

    found = _with_positions(spark.read.schema(FIELDS_DDL).parquet(f"{work_dir}/fields"))
    return found.unionByName(ranges.filter("unreadable").select("file_name").distinct(), allowMissingColumns=True)


def ingest_split_files(spark: SparkSession, folder: str, out_dir: str) -> IngestResult:
    """Stage the csv and tsv files of a folder as :func:`ingest_raw_feeds` does, however large each of them is."""
    files = spark.createDataFrame(list_folder(spark, folder), "path string, file_name string, size long, modified long").select(
        file_id_of("path").alias("file_id"), "file_name", F.regexp_extract("file_name", r"\.([^.]*)$", 1).alias("extension"))
    records = read_split_files(spark, folder, f"{out_dir}/work").join(files, "file_name")
    empty_as_null = F.transform("fields", lambda f: F.nullif(f, F.lit("")))
    records.select(
        "file_id", "file_name", "record", "row_number", F.col("header_count").cast("int").alias("header_count"),
        F.when(F.col("record") == 0, F.col("fields")).otherwise(empty_as_null).alias("fields")).write.parquet(f"{out_dir}/records")
    return stage_records(files, spark.read.parquet(f"{out_dir}/records"), out_dir)
