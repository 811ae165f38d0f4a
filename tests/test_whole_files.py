"""Files with fields over several lines, and vocabulary workbooks; all contents are made up for the tests."""

from __future__ import annotations

import io
import zipfile

import pytest

from catalog_enrich.operators.taxonomy import Vocabulary, workbook_vocabulary
from catalog_enrich.session import new_run_dir
from catalog_enrich.sources.raw_feeds import OpenQuote, ingest_raw_feeds, read_records
from catalog_enrich.sources.workbooks import read_vocabulary_workbooks


@pytest.mark.parametrize(("text", "records"), [
    ('a,b\r\n"x\n\ny",2\rz,', [["a", "b"], ["x\n\ny", "2"], ["z", ""]]),
    ('"say ""hi""",5" pipe\n   \n\n,\n', [['say "hi"', '5" pipe'], ["", ""]]),
    ('"a"b,c', [["ab", "c"]]),
    ('""\n', [[""]]),
    ("", []),
    ('"' + 'long ""text"", ' * 50_000 + '"', [['long "text", ' * 50_000]]),
])
def test_records(text, records):
    assert list(read_records(text, ",")) == records


def test_open_quote():
    with pytest.raises(OpenQuote):
        list(read_records('a,b\n1,"2\n3,4\n', ","))


def test_raw_feeds(spark):
    files = [(1, "a.csv", "csv", b'\xef\xbb\xbfSKU,Description,Remarks\r\n 1 ,"BF CHUCK\nROLL",N/A\r\n1,2,3,4\r\n  \r\n2\r\n'),
             (2, "b.tsv", "tsv", "code\tproduct name\tdept\r7\tx\tCafé".encode("latin-1")),
             (3, "open.csv", "csv", b'sku,group\n1,a\n2,"b\n'), (4, "header.csv", "csv", b"sku\n"),
             (5, "none.csv", "csv", None), (6, "other.txt", "txt", b"sku\n1\n")]
    found = ingest_raw_feeds(spark.createDataFrame(files, "file_id long, file_name string, extension string, content binary"),
                             new_run_dir(spark, "test"))
    staged = {(r.file_id, r.row_number): r for r in found.staged.collect()}
    assert {k: (r.source_filename, r.product_code, r.product_description, r.category_description)
            for k, r in staged.items()} == {
        (1, 0): ("a.csv", "1", "BF CHUCK\nROLL", "Beef Chuck"), (1, 1): ("a.csv", "2", None, "Uncategorized"),
        (2, 0): ("b.tsv", "7", None, "Café")}
    assert staged[1, 0].extras == {"Remarks": None} and staged[2, 0].extras == {"product name": "x"}
    assert {(r.file_id, r.reason) for r in found.rejects.collect()} == {
        (3, "unreadable"), (4, "empty"), (5, "empty"), (6, "unsupported")}
    assert [(r.file_id, r.record, r.fields) for r in found.quarantine.collect()] == [(1, 2, ["1", "2", "3", "4"])]


def workbook(sheets: dict[str, list[list[str | None]]]) -> bytes:
    """A minimal xlsx file with inline texts."""
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    office = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    package = "http://schemas.openxmlformats.org/package/2006/relationships"
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as out:
        out.writestr("xl/workbook.xml", f'<workbook {main} xmlns:r="{office}"><sheets>' + "".join(
            f'<sheet name="{name}" sheetId="{i}" r:id="r{i}"/>' for i, name in enumerate(sheets, 1)) + "</sheets></workbook>")
        out.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{package}">' + "".join(
            f'<Relationship Id="r{i}" Target="s{i}.xml"/>' for i in range(1, len(sheets) + 1)) + "</Relationships>")
        for i, rows in enumerate(sheets.values(), 1):
            cells = "".join("<row>" + "".join(f'<c t="inlineStr"><is><t>{c or ""}</t></is></c>' for c in row) + "</row>"
                            for row in rows)
            out.writestr(f"xl/s{i}.xml", f"<worksheet {main}><sheetData>{cells}</sheetData></worksheet>")
    return file.getvalue()


GRADES = [["Common Synonyms &amp; Acronyms", "Official / Commercial Grade Name"], ["PR", "Prime"]]


def test_workbooks(spark):
    cuts = [["Sub-primal", "Notes", "Known Synonyms"], ["Flat Iron", "x", "top blade, ,fi"], ["Clod", None, "N/A"],
            ["", "y", "z"], ["Flat Iron", None, "blade"]]
    files = [(1, workbook({"Notes": [["a"]], "Beef Chuck": cuts, "Grades": GRADES, "beef rib": [["b"]]})),
             (2, workbook({"Beef Chuck": cuts})), (3, workbook({"Beef Rib": [["Cut"]], "Grades": GRADES})),
             (4, workbook({"Beef Rib": [], "Grades": GRADES})), (5, b"PK"), (6, None)]
    rows, rejects = read_vocabulary_workbooks(
        spark.createDataFrame(files, "workbook_id long, content binary"), new_run_dir(spark, "test"))
    assert {tuple(r[:5]) + (tuple(r.synonyms),) for r in workbook_vocabulary(rows).collect()} == {
        (1, "Beef Chuck", 1, "Flat Iron", 0, ("blade",)), (1, "Beef Chuck", 1, "Clod", 1, ()),
        (1, "Grades", 2, "Prime", 0, ("PR",))}
    assert {r.workbook_id: r.reason for r in rejects.collect()} == {
        2: "no grade sheet", 3: "no column Sub-primal in Beef Rib", 4: "no column Sub-primal in Beef Rib",
        5: "unreadable", 6: "unreadable"}
    vocabulary = Vocabulary.from_taxonomy(rows.filter("workbook_id = 1"))
    assert vocabulary.primals == ["Chuck"] and vocabulary.cut_names("Chuck") == ["Flat Iron", "Clod"]
