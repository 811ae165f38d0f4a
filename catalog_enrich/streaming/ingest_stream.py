"""Continuous ingestion of landing files as they arrive.

The stream carries file manifest rows (one per arriving file, in any order,
late files included).  Each micro-batch ingests exactly the files it names and
writes their staged rows, rejects and quarantined lines, all with the ``file_id``,
into one folder per batch, so the number of folders and files follows the batches
and not the supplier files.  A folder is named by the files it was made for: a
micro-batch replayed after a restart replaces its own folder, and files that another
batch has ingested are left out, so every file lands exactly once.  A re-upload
under a new name has a new ``file_id`` and is a new file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from catalog_enrich.sources import feeds


def ingest_batch(files: DataFrame, feed_lines: DataFrame, sheet_rows: DataFrame, out_dir: str) -> None:
    """Ingest the files of one batch into ``out_dir`` (``staged``, ``rejects``, ``quarantine``)."""
    files = files.dropDuplicates(["file_id"]).persist()
    parsed = None
    try:
        seen = files.agg(F.count("file_id").alias("n"), F.bit_xor(F.xxhash64("file_id")).alias("hash")).first()
        if not seen.n:
            return
        name = f"files-{seen.n}-{seen.hash & (1 << 64) - 1:016x}"
        new = files
        if (earlier := _ingested(files.sparkSession, out_dir)) is not None:
            new = files.join(earlier.where(F.col("batch") != name), "file_id", "left_anti")
        ids = F.broadcast(new.select("file_id"))  # one number per file of this batch
        lines, sheets = (rows.join(ids, "file_id", "left_semi") for rows in (feed_lines, sheet_rows))
        parsed = feeds.parsed_lines(new, lines).persist()
        outputs = {
            "staged": feeds.staged_rows(new, lines, sheets, parsed),
            "rejects": feeds.ingest_rejects(new, lines, sheets, parsed),
            "quarantine": feeds.scan_bad_lines(new, lines, parsed),
            "ingested": new.select("file_id"),
        }
        for kind, df in outputs.items():
            df.hint("rebalance").write.mode("overwrite").parquet(f"{out_dir}/{kind}/batch={name}")
    finally:
        files.unpersist()
        if parsed is not None:
            parsed.unpersist()


def _ingested(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """``file_id`` and ``batch`` of all files ingested so far, or None before the first batch."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{out_dir}/ingested")
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return None
    return spark.read.schema("file_id long, batch string").parquet(f"{out_dir}/ingested")


def start_ingest_stream(file_events: DataFrame, feed_lines: DataFrame, sheet_rows: DataFrame,
                        out_dir: str, checkpoint_dir: str, available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Start the ingestion stream over ``file_events`` (a streaming DataFrame of manifest rows)."""
    def run(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, feed_lines, sheet_rows, out_dir)

    writer = (file_events.writeStream.foreachBatch(run)
              .option("checkpointLocation", checkpoint_dir).queryName("landing-ingest"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_staged(spark, out_dir: str) -> DataFrame:
    """The staged rows written so far by the ingestion stream."""
    return spark.read.parquet(f"{out_dir}/staged")


def start_folder_ingest_stream(spark, folder: str, out_dir: str, checkpoint_dir: str,
                               available_now: bool = True,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Ingest supplier files as they land in ``folder`` (``binaryFile`` streaming source).

    Each micro-batch reads only the files that arrived since the last one, turns
    them into manifest rows, lines and workbook rows on the executors, and
    ingests them like :func:`ingest_batch`.  Files are read once, by the batch
    they arrive in; the source's checkpoint remembers which files were seen.
    The ``binaryFile`` source does not deliver empty files.
    """
    import sys

    from pyspark import cloudpickle
    from pyspark.sql import functions as F

    from catalog_enrich.sources import landing

    cloudpickle.register_pickle_by_value(sys.modules[landing.__name__])

    reader = spark.readStream.format("binaryFile").schema(
        "path string, modificationTime timestamp, length bigint, content binary")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.load(folder)

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            name = F.regexp_extract("path", r"([^/]*)$", 1)
            ext = F.regexp_extract(name, r"\.([^.]*)$", 1)
            with_id = batch.select(F.abs(F.xxhash64("path")).alias("file_id"), "path",
                                   name.alias("file_name"), ext.alias("extension"),
                                   F.col("length").alias("size_bytes"),
                                   F.col("modificationTime").alias("modified_at"), "content")
            files = with_id.select("file_id", "path", "file_name", "extension", "size_bytes",
                                   "modified_at", F.md5("content").alias("md5"))
            text = (with_id.where(F.col("extension").isin(*landing.TEXT_EXTENSIONS))
                    .select("file_id", "content"))
            books = with_id.where(F.col("extension") == "xlsx").select("file_id", "content")
            lines = text.mapInPandas(landing.split_lines, landing.LINES_DDL)
            sheets = books.mapInPandas(landing.parse_workbooks, landing.SHEETS_DDL)
            ingest_batch(files, lines, sheets, out_dir)
        finally:
            batch.unpersist()

    writer = (events.writeStream.foreachBatch(run)
              .option("checkpointLocation", checkpoint_dir).queryName("landing-folder-ingest"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
