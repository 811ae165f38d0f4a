"""Files read by many tasks give the same records as files read whole; all contents are made up for the tests."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from catalog_enrich.session import new_run_dir
from catalog_enrich.sources.raw_feeds import OpenQuote, ingest_raw_feeds, read_records
from catalog_enrich.sources.split_files import QuoteScanner, ingest_split_files


def test_quote_state_matches_the_record_reader():
    draw = random.Random(1)
    for _ in range(20_000):
        line = "".join(draw.choices('a",\r ', weights=[2, 4, 2, 0.3, 1], k=draw.randrange(12)))
        for inside in (False, True):
            try:
                list(read_records('"' * inside + line, ","))
                is_open = False
            except OpenQuote:
                is_open = True
            assert QuoteScanner(",").ends_inside(line.encode(), inside) == is_open, (line, inside)


def made_file(seed: int, rows: int) -> bytes:
    draw = random.Random(seed)
    values = ["12", "", "N/A", '"Chuck, Roll"', '"two\nlines"', '"a ""b""\r\n\n,c"', '5" pipe', '"' + "long\n" * 300 + '"', "x"]
    ends = ["\n", "\r\n", "\r", "\n  \n", "\n\n"]
    return "".join(["SKU,Description,Remarks\n", *(
        ",".join(draw.choices(values, weights=[9, 3, 1, 3, 2, 2, 2, 0.3, 9], k=draw.choice([2, 3, 3, 3, 4])))
        + draw.choices(ends, weights=[9, 5, 1, 1, 1])[0] for _ in range(rows))]).encode()


@pytest.fixture
def small_ranges(spark):
    settings = {"spark.sql.files.maxPartitionBytes": "3000", "spark.sql.files.openCostInBytes": "0"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_split_files_give_the_records_of_whole_files(spark, small_ranges):
    files = {"north store+1.csv": b"\xef\xbb\xbf" + made_file(1, 800), "south.csv": made_file(2, 300) + "é,1\n".encode("latin-1"),
             "open.csv": made_file(3, 300) + b'1,"b\n', "empty.csv": b"", "header.csv": b"sku\n", "note.txt": b"sku\n1\n",
             "quoted.csv": b'SKU,Description\n1,"' + b"line, of one field\n" * 900 + b'"\n2,b',
             "dépôt.tsv": "\n\nsku\tdept\n7\tCafé, \"x\n".encode()}
    folder = tempfile.mkdtemp(prefix="landing-")
    for name, content in files.items():
        with open(os.path.join(folder, name), "wb") as out:
            out.write(content)
    whole = ingest_raw_feeds(spark.createDataFrame(
        [(i, name, name[-3:], content) for i, (name, content) in enumerate(files.items())],
        "file_id long, file_name string, extension string, content binary"), new_run_dir(spark, "test"))
    run_dir = new_run_dir(spark, "test")
    split = ingest_split_files(spark, folder, run_dir)
    for part in ("staged", "rejects", "quarantine"):
        expected, found = (sorted(map(str, getattr(r, part).drop("file_id").collect())) for r in (whole, split))
        assert found == expected and found
    ranges = {r.file_name: r["count"] for r in spark.read.parquet(f"{run_dir}/work/ranges").groupBy("file_name").count().collect()}
    assert ranges["north store+1.csv"] >= 8 and ranges["quoted.csv"] >= 5
