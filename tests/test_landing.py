"""Reading a real landing folder: files written here (made-up supplier rows) are listed, split, parsed and ingested."""

from __future__ import annotations

import os
import tempfile
import zipfile

from brute import rows
from catalog_enrich.plans.ingest import ingest_directory
from catalog_enrich.session import shared_dir
from catalog_enrich.sources.landing import read_landing_folder


def _xlsx(path: str, sheets: dict[str, list[list[str | None]]]) -> None:
    """A minimal workbook: shared strings for text, one worksheet per sheet."""
    strings: list[str] = []

    def sid(text: str) -> int:
        if text not in strings:
            strings.append(text)
        return strings.index(text)

    sheet_xml = []
    for rows_ in sheets.values():
        out = []
        for r, row in enumerate(rows_, start=1):
            cells = []
            for c, val in enumerate(row):
                if val is None:
                    continue
                ref = f"{chr(65 + c)}{r}"
                cells.append(f'<c r="{ref}" t="s"><v>{sid(val)}</v></c>')
            out.append(f'<row r="{r}">{"".join(cells)}</row>')
        sheet_xml.append('<?xml version="1.0"?><worksheet xmlns="http://schemas.openxmlformats.org/'
                         f'spreadsheetml/2006/main"><sheetData>{"".join(out)}</sheetData></worksheet>')
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    book = (f'<?xml version="1.0"?><workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
            + "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheets))
            + "</sheets></workbook>")
    rels = ('<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
            'relationships">' + "".join(
                f'<Relationship Id="rId{i + 1}" Type="{rel}/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
                for i in range(len(sheets))) + "</Relationships>")
    shared = (f'<?xml version="1.0"?><sst xmlns="{main}">'
              + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", shared)
        for i, x in enumerate(sheet_xml):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", x)


def test_landing_folder_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    with open(os.path.join(folder, "north.csv"), "wb") as f:
        f.write(b'Item Code,Description,Dept,Qty On Hand\r\n0012,"Chuck Roll, Choice",Beef Chuck,5\r\n'
                b"\r\n0013,Flat Iron 8oz,,2\r\n0014,x,y,z,extra\r\n")
    with open(os.path.join(folder, "south.tsv"), "wb") as f:
        f.write("SKU\tproduct_name\tgroup\nA1\tBoné-In Arm Roast\tBeef Chuck\n".encode("latin-1"))
    with open(os.path.join(folder, "empty.csv"), "wb"):
        pass
    with open(os.path.join(folder, "old.xls"), "wb") as f:
        f.write(b"\xd0\xcf\x11\xe0 not a workbook")
    _xlsx(os.path.join(folder, "west.xlsx"), {
        "Inventory": [["product_code", "Product Description", "category"], ["0099", "Top Blade", None],
                      ["0100", None, "Pork"]],
        "Notes": [["free text"]]})
    files, lines, sheets = read_landing_folder(spark, folder)
    by_name = {r["file_name"]: r for r in rows(files)}
    assert set(by_name) == {"north.csv", "south.tsv", "empty.csv", "old.xls", "west.xlsx"}
    assert by_name["empty.csv"]["size_bytes"] == 0
    out = f"{shared_dir(spark)}/landing-{os.path.basename(folder)}"
    res = ingest_directory(files, lines, sheets, out)
    staged = {(r["source_filename"], r["row_number"]): r for r in rows(res.staged)}
    assert staged[("north.csv", 0)]["product_description"] == "Chuck Roll, Choice"
    assert staged[("north.csv", 1)]["category_description"] == "Beef Chuck"
    assert staged[("north.csv", 0)]["extras"] == {"Qty On Hand": "5"}
    assert ("north.csv", 2) not in staged
    assert staged[("south.tsv", 0)]["product_description"] == "Boné-In Arm Roast"
    assert staged[("west.xlsx", 0)]["product_code"] == "0099"
    assert staged[("west.xlsx", 1)]["category_description"] == "Pork"
    rejects = {r["file_name"]: r["reason"] for r in rows(res.rejects.join(files, "file_id"))}
    assert rejects == {"empty.csv": "empty", "old.xls": "unsupported"}
    assert [(r["line_no"], r["field_count"]) for r in rows(res.quarantine)] == [(5, 5)]


def test_folder_stream_ingests_each_file_once(spark):
    from catalog_enrich.plans.ingest import ingest_directory
    from catalog_enrich.streaming.ingest_stream import read_staged, start_folder_ingest_stream

    folder = tempfile.mkdtemp(prefix="landing-stream-")
    with open(os.path.join(folder, "a.csv"), "wb") as f:
        f.write(b"SKU,Description,Category\n1,Chuck Roll,Beef Chuck\n2,Flat Iron,\n")
    run = f"{shared_dir(spark)}/folder-stream-{os.path.basename(folder)}"
    start_folder_ingest_stream(spark, folder, f"{run}/out", f"{run}/ckpt").awaitTermination()
    _xlsx(os.path.join(folder, "b.xlsx"), {"S": [["code", "item_name", "dept"], ["7", "Top Blade", "Beef Chuck"]]})
    with open(os.path.join(folder, "c.tsv"), "wb") as f:
        f.write(b"code\tdescription\n9\tRibeye\n")
    start_folder_ingest_stream(spark, folder, f"{run}/out", f"{run}/ckpt").awaitTermination()
    start_folder_ingest_stream(spark, folder, f"{run}/out", f"{run}/ckpt").awaitTermination()
    cols = ["source_filename", "row_number", "product_code", "product_description", "category_description"]
    streamed = sorted(tuple(r[c] for c in cols) for r in rows(read_staged(spark, f"{run}/out")))
    files, lines, sheets = read_landing_folder(spark, folder)
    batch = ingest_directory(files, lines, sheets, f"{run}/batch").staged
    assert streamed == sorted(tuple(r[c] for c in cols) for r in rows(batch))
    assert len(streamed) == 4


def test_stream_output_follows_the_batches_not_the_files(spark):
    from catalog_enrich.streaming.ingest_stream import ingest_batch, read_staged

    files = spark.createDataFrame([(i, f"/in/{i}.csv", f"{i}.csv", "csv") for i in range(40)],
                                  "file_id long, path string, file_name string, extension string")
    lines = spark.createDataFrame([(i, n, text) for i in range(40) for n, text in ((1, b"SKU,Description"), (2, b"7,Ribeye"))],
                                  "file_id long, line_no int, line_bytes binary")
    sheets = spark.createDataFrame([], "file_id long, sheet_ord int, sheet_name string, row_index int, cells array<string>")
    out = tempfile.mkdtemp(prefix="stream-batches-")
    # The second batch is repeated, as after a restart, and names ten files of the first once more.
    for low, high in ((0, 30), (20, 40), (20, 40)):
        ingest_batch(files.where(f"file_id >= {low} and file_id < {high}"), lines, sheets, out)
    staged = read_staged(spark, out)
    assert sorted(r.source_filename for r in staged.collect()) == sorted(f"{i}.csv" for i in range(40))
    assert len([name for name in os.listdir(f"{out}/staged") if "=" in name]) == 2
