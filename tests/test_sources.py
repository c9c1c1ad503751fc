"""Exports, table conformance and workbook decoding."""

import datetime as dt
import glob
import io
import os
import zipfile

import pytest

from bobina.sources.exports import BOM, export_csv, read_csv_export
from bobina.sources.tables import MissingColumnsError, PO_LINES_SCHEMA, conform
from bobina.sources.workbooks import (
    EXCEL_EPOCH, _serial_text, decode_workbook, scan_workbooks, workbook_freshness, workbook_properties,
)


def test_csv_export_has_bom_and_round_trips(spark, scratch):
    df = spark.createDataFrame([("a;b", "1,50"), ("ç", None)], "name string, price string")
    path = export_csv(df.coalesce(1), os.path.join(scratch, "out"))
    part = sorted(glob.glob(os.path.join(path, "part-*")))[0]
    head = open(part, "rb").read()
    assert head.startswith(BOM.encode("utf-8") + b"name;price")
    back = read_csv_export(spark, path)
    assert back.columns == ["name", "price"]
    assert sorted(back.collect(), key=lambda r: r.name) == sorted(df.collect(), key=lambda r: r.name)


def test_conform_types_absent_optional_columns(spark):
    df = spark.createDataFrame([(1, "4500000001", 10)], "line_id long, order_no string, pos_no int")
    out = conform(df, PO_LINES_SCHEMA, ("line_id", "order_no", "pos_no"))
    assert out.columns == PO_LINES_SCHEMA.fieldNames()
    assert out.first().pos_value is None
    with pytest.raises(MissingColumnsError, match="pos_no"):
        conform(df.drop("pos_no"), PO_LINES_SCHEMA, ("line_id", "order_no", "pos_no"))


def tiny_workbook() -> bytes:
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                   '<sheet name="Preços e Condições" sheetId="1" r:id="rId1"/><sheet name="Notas" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/>'
                   f'<Relationship Id="rId2" Type="{rel}/worksheet" Target="/xl/worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}"><si><t>Supplier</t></si><si><r><t>Cur</t></r><r><t>rent Price</t></r></si></sst>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{main}"><numFmts><numFmt numFmtId="170" formatCode="dd/mm/yyyy"/></numFmts>'
                   '<cellXfs><xf numFmtId="0"/><xf numFmtId="170"/><xf numFmtId="4"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="AA1" t="inlineStr"><is><t>x</t></is></c></row>'
                   '<row r="2"><c r="A2" t="str"><f>A1</f><v>ACME</v></c><c r="B2" s="2"><v>6.5</v></c><c r="C2" s="1"><v>45292.5</v></c>'
                   '<c r="D2" t="b"><v>1</v></c><c r="E2"/></row></sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{main}"><sheetData><row r="1"><c r="A1"><v>1</v></c></row></sheetData></worksheet>')
        z.writestr("docProps/core.xml", '<cp:coreProperties xmlns:cp="http://schemas.openxmlformats.org/package/2006/metadata/core-properties" '
                   'xmlns:dcterms="http://purl.org/dc/terms/"><dcterms:modified>2025-03-01T10:00:00Z</dcterms:modified></cp:coreProperties>')
    return buf.getvalue()


def test_decode_workbook_cells():
    cells = decode_workbook("q.xlsx", tiny_workbook(), ["Preços e Condições"])
    assert cells == [
        ("q.xlsx", "Preços e Condições", 0, 0, "text", "Supplier"),
        ("q.xlsx", "Preços e Condições", 0, 1, "text", "Current Price"),
        ("q.xlsx", "Preços e Condições", 0, 26, "text", "x"),
        ("q.xlsx", "Preços e Condições", 1, 0, "text", "ACME"),
        ("q.xlsx", "Preços e Condições", 1, 1, "number", "6.5"),
        ("q.xlsx", "Preços e Condições", 1, 2, "datetime", "2024-01-01T12:00:00"),
        ("q.xlsx", "Preços e Condições", 1, 3, "bool", "true"),
    ]


def test_scan_folder(spark, scratch):
    os.makedirs(os.path.join(scratch, "2024 old"))
    for name in ("a.xlsx", "b.xlsm", "2024 old/a.xlsx", "ignored.txt"):
        with open(os.path.join(scratch, name), "wb") as f:
            f.write(tiny_workbook())
    got = scan_workbooks(spark, scratch)
    assert sorted(r.source for r in got.select("source").distinct().collect()) == ["2024 old/a.xlsx", "a.xlsx", "b.xlsm"]
    assert got.count() == 3 * 8
    assert {r.source for r in scan_workbooks(spark, os.path.join(scratch, "a.xlsx")).collect()} == {"a.xlsx"}


def test_times_are_rounded_to_seconds():
    start = dt.datetime(2024, 1, 1)
    for second in range(0, 86400, 977):
        moment = start + dt.timedelta(seconds=second)
        assert _serial_text((moment - EXCEL_EPOCH) / dt.timedelta(days=1)) == moment.isoformat()


def test_freshness_prefers_document_date(spark):
    df = spark.createDataFrame(
        [("a", "quotes", dt.datetime(2025, 1, 2, 3, 4), dt.datetime(2025, 2, 1)),
         ("b", "orders", None, dt.datetime(2025, 2, 1, 23, 59)), ("c", "orders", None, None)],
        "source string, subject string, doc_modified timestamp_ntz, file_mtime timestamp_ntz")
    got = {r.source: (r.last_update, r.last_update_text) for r in workbook_freshness(df).collect()}
    assert got == {"a": (dt.datetime(2025, 1, 2, 3, 4), "02/01/2025"), "b": (dt.datetime(2025, 2, 1, 23, 59), "01/02/2025"),
                   "c": (None, "N/A")}


def test_workbook_properties(spark, scratch):
    with open(os.path.join(scratch, "a.xlsx"), "wb") as f:
        f.write(tiny_workbook())
    row = workbook_properties(spark, scratch).first()
    assert (row.source, row.doc_modified, row.size_bytes) == ("a.xlsx", dt.datetime(2025, 3, 1, 10, 0), len(tiny_workbook()))
    assert row.file_mtime is not None
