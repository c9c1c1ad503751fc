"""Quote workbook files decoded from their bytes: made-up files with odd cells, and damaged ones."""

import datetime as dt
import io
import os
import zipfile

import pytest

from bobina.plans import jobs
from bobina.sources.workbooks import decode_files, decode_workbook, shows_date

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
STYLES = ["General", "dd/mm/yyyy", '"R$" #,##0.00;[Red]-"R$" #,##0.00', '0" dmy"', "[$US$-409] #,##0.00"]


def workbook(sheets, strings="", modified=None, since_1904=False):
    """Bytes of a workbook file with the XML of each sheet's rows."""
    formats = "".join(f'<numFmt numFmtId="{200 + k}" formatCode="{f.replace(chr(34), "&quot;")}"/>' for k, f in enumerate(STYLES))
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{RELATIONS}"><workbookPr date1904="{int(since_1904)}"/><sheets>' + "".join(
            f'<sheet name="{name}" sheetId="{k}" r:id="r{k}"/>' for k, name in enumerate(sheets)) + "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(
            f'<Relationship Id="r{k}" Target="worksheets/s{k}.xml"/>' for k in range(len(sheets))) + "</Relationships>",
        "xl/styles.xml": f'<styleSheet xmlns="{MAIN}"><numFmts>{formats}</numFmts><cellXfs>' + "".join(
            f'<xf numFmtId="{200 + k}"/>' for k in range(len(STYLES))) + "</cellXfs></styleSheet>",
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN}">{strings}</sst>',
        **{f"xl/worksheets/s{k}.xml": f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>' for k, rows in enumerate(sheets.values())},
    }
    if modified:
        parts["docProps/core.xml"] = (
            '<cp:coreProperties xmlns:cp="http://schemas.openxmlformats.org/package/2006/metadata/core-properties" '
            f'xmlns:dcterms="http://purl.org/dc/terms/"><dcterms:modified>{modified}</dcterms:modified></cp:coreProperties>')
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return out.getvalue()


def quote_sheet(*rows):
    """A header row and offers, with texts in the cells."""
    cell = lambda v: f'<c t="inlineStr"><is><t>{v}</t></is></c>' if isinstance(v, str) else f"<c><v>{v}</v></c>"
    return "".join("<row>" + "".join(map(cell, row)) + "</row>" for row in (("Impress Type", "Supplier", "Current Price"), *rows))


def test_kinds_of_cells():
    rows = """<row r="2"><c r="B2" t="s"><v>0</v></c><c r="C2" t="s"><v>1</v></c><c r="D2" t="e"><f>1/0</f><v>#DIV/0!</v></c>
      <c r="E2" t="str"><f>A1</f><v> a </v></c><c r="F2" t="str"><f>A1</f><v></v></c><c r="G2"><f>A1</f></c></row>
      <row r="4"><c r="A4" s="1"><v>1.5</v></c><c s="2"><v>2</v></c><c s="3"><v>3</v></c><c s="4"><v>4</v></c><c t="b"><v>0</v></c>
      <c t="d"><v>2024-05-06T07:08:09</v></c><c s="1"><v>1e12</v></c></row>"""
    strings = "<si><r><t>Pa</t></r><r><t>pel </t></r><rPh><t>no</t></rPh></si><si><t></t></si>"
    cells = [c[2:] for c in decode_workbook("q", workbook({"S": rows}, strings))]
    assert cells == [(1, 1, "text", "Papel "), (1, 2, "text", ""), (1, 4, "text", " a "), (3, 0, "datetime", "1900-01-01T12:00:00"), (3, 1, "number", "2"),
                     (3, 2, "number", "3"), (3, 3, "number", "4"), (3, 4, "bool", "false"), (3, 5, "datetime", "2024-05-06T07:08:09"),
                     (3, 6, "number", "1e12")]
    dated = decode_workbook("q", workbook({"S": '<row><c s="1"><v>1</v></c></row>'}, since_1904=True))
    assert dated == [("q", "S", 0, 0, "datetime", "1904-01-02T00:00:00")]


@pytest.mark.parametrize("code, date", [("[h]:mm", True), ("[SS]", True), ("[Red]0", False), (r"0\d", False), ("_d0", False), ("hh:mm", True), ("General", False)])
def test_date_formats(code, date):
    assert shows_date(code) == date


def test_damaged_files_stop_no_other(spark):
    good = workbook({"S": '<row><c><v>1</v></c><c t="inlineStr"><is><t/></is></c></row>'}, modified="2024-01-02T03:04:05+02:00")
    files = {"good": good, "cut": good[:len(good) // 2], "empty": b"", "none": None, "text": b"hello", "no sheets": workbook({}),
             "no date": workbook({"S": ""}, modified="yesterday"), "xml": workbook({"S": "<row>"})}
    got = decode_files(spark.createDataFrame([(k, v) for k, v in files.items()], "path string, content binary").coalesce(1)).collect()
    assert [r[:6] for r in got if r.sheet] == [("good", "S", 0, 0, "number", "1")]
    about = {r.source: (r.doc_modified, r.problem is not None) for r in got if not r.sheet}
    assert about == {"good": (dt.datetime(2024, 1, 2, 3, 4, 5), False), "no sheets": (None, False), "no date": (None, False),
                     **{k: (None, True) for k in ("cut", "empty", "none", "text", "xml")}}


def test_offers_of_a_folder(spark, scratch):
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    name = "Preços e Condições"
    book = lambda price, **more: workbook({"Other": "", name: quote_sheet(("Kraft", "ACME", price), ("Kraft", "ACME", ""))}, **more)
    files = [(1, "a/q.xlsx", old, book(1.5)), (2, "b/q.xlsx", old, book("R$ 2,50", modified="2023-03-04T05:06:07Z")), (3, "a/q.xlsx", new, book(3)),
             (4, "c/q.xlsx", None, book(4)), (5, "d/q.xlsx", new, b"PK"), (6, "e/q.xlsx", new, workbook({name: "<row><c><v>1</v></c></row>"}))]
    spark.createDataFrame(files, "file_id long, path string, file_mtime timestamp_ntz, content binary").write.parquet(
        os.path.join(scratch, "workbook_files.parquet"))
    paths = jobs.run_quotes_from_files(spark, scratch, os.path.join(scratch, "out"))
    offers = {(r.source, r.row_idx): (r.current_price, r.tco_kg, r.last_update) for r in spark.read.parquet(paths["offers"]).collect()}
    assert offers == {("a/q.xlsx", 1): (3.0, 3.0, new), ("b/q.xlsx", 1): (2.5, 2.5, dt.datetime(2023, 3, 4, 5, 6, 7)), ("c/q.xlsx", 1): (4.0, 4.0, None)}
    assert [r.source for r in spark.read.parquet(paths["unreadable"]).collect()] == ["d/q.xlsx"]
    assert [r.source for r in spark.read.parquet(paths["missing_headers"]).collect()] == ["e/q.xlsx"]
