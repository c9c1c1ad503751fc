"""Order and receipt workbooks from cells made up for the test, worked out by hand."""

import datetime as dt
import os

import pandas as pd
import pytest

from bobina.operators import sheets
from bobina.operators.receipts import clean_receipts
from bobina.plans import jobs

CELLS = "source string, sheet string, row_idx int, col_idx int, kind string, value string"


def grid(source, sheet, rows):
    """Cells of a list of rows; None leaves a cell out, and (kind, text) sets its kind."""
    return [(source, sheet, r, c, *(v if isinstance(v, tuple) else ("text", v)))
            for r, row in enumerate(rows) for c, v in enumerate(row) if v is not None]


def write(spark, folder, cells):
    spark.createDataFrame(cells + cells[:3], CELLS).repartition(4).write.parquet(f"{folder}/sheet_cells.parquet")


def test_orders_use_their_own_lookups(spark, scratch):
    head = ["Pos. No.", " Order\n No. ", "Supplier Group", "Paymentterms", "Pos. Value", "Order Date", "Order No.", "Colour"]
    full = [head,
            ["10", "A1", "7.0", "T", "1.5", ("number", "45292"), "late", "red"],
            ["10.5", "A2", "8", "U", "x", "bad", None, None],
            [None] * 7 + ["only unknown columns"],
            [("text", "")] + [None] * 7,
            ["20", None, "9", " T ", None, None, "late", None]]
    groups = [["Group number", "Description"], ["7", "First"], ["7.0", "Second"], ["8", None]]
    terms = [["Maturity days", "Payment Term", "Payment Term Description"], ["30", "T", "thirty"]]
    cells = grid("a.xlsx", "T001", full) + grid("a.xlsx", "Supplier Group", groups) + grid("a.xlsx", "Payment Terms", terms)
    cells += grid("b.xlsx", "T001", [head[:4], ["10", "B1", "7", "T"]]) + grid("b.xlsx", "Supplier Group", [["Group number"], ["7"]])
    cells += grid("b.xlsx", "Payment Terms", [terms[0], ["60", "T", "sixty"]])
    cells += grid("c.xlsx", "T001", [["Order No."], ["C1"]]) + grid("d.xlsx", "PAPER BASE", [["Value EUR"], ["1"]])
    write(spark, scratch, cells)
    paths = jobs.run_orders_from_workbooks(spark, scratch, f"{scratch}/out")
    got = {(r.source, r.row_idx): r for r in spark.read.parquet(paths["prepared"]).collect()}
    picked = {k: (r.order_no, r.pos_no, r.supplier_group, r.term_description, r.maturity_days, r.spend) for k, r in got.items()}
    assert picked == {
        ("a.xlsx", 1): ("A1", 10, "First", "thirty", 30.0, 1.5), ("a.xlsx", 2): ("A2", None, "Sem grupo", None, None, 0.0),
        ("a.xlsx", 5): (None, 20, "Sem grupo", "thirty", 30.0, 0.0), ("b.xlsx", 1): ("B1", 10, "N/A", "sixty", 60.0, 0.0),
        ("c.xlsx", 1): ("C1", None, "N/A", "N/A", None, 0.0)}
    assert got["a.xlsx", 1].order_date == dt.datetime(2024, 1, 1) and got["a.xlsx", 1].order_year == 2024
    missing = {tuple(r) for r in spark.read.parquet(paths["missing"]).collect()}
    assert {m for m in missing if m[0] == "c.xlsx" and m[2] is None} == {("c.xlsx", "Supplier Group", None), ("c.xlsx", "Payment Terms", None)}
    assert ("b.xlsx", "Supplier Group", "Description") in missing and ("a.xlsx", "T001", "Name") in missing
    assert ("a.xlsx", "T001", "Order No.") not in missing and not any(m[0] == "d.xlsx" for m in missing)


def test_receipts_need_all_columns(spark, scratch):
    head = ["Month.Year", "Supplier name", "Mat  Description ", "Quantity KG", "Value EUR", "Material Group"]
    rows = [head,
            ["01/2024", "123456 - ACME", " paper ", ("number", "1.234"), "1.234,50", "X"],
            ["01/2024", "ACME", None, "1.234", ("number", "2e1"), None],
            ["01/2024", "ACME", None, ("datetime", "2024-01-01T00:00:00"), "5", None],
            [None, "ACME", None, "5", "5", None]]
    cells = grid("a.xlsx", "PAPER BASE", rows) + grid("b.xlsx", "PAPER BASE", [head[:5], *[r[:5] for r in rows[1:]]])
    write(spark, scratch, cells)
    paths = jobs.run_receipts_from_workbooks(spark, scratch, f"{scratch}/out")
    got = {(r.source, r.row_idx): (r.supplier_code, r.supplier, r.mat_description, r.quantity_kg, r.value_eur, r.month_date)
           for r in spark.read.parquet(paths["clean"]).collect()}
    january = dt.date(2024, 1, 1)
    assert got == {("a.xlsx", 1): ("123456", "ACME", "paper", 1.234, 1234.5, january), ("a.xlsx", 2): (got["a.xlsx", 2][0], "ACME", None, 1.234, 20.0, january)}
    assert [tuple(r) for r in spark.read.parquet(paths["rejected"]).collect()] == [("b.xlsx", "PAPER BASE", "Material Group")]


def plain_rows(folder, sheet, headers):
    """The sheet's rows read with pandas: one dict of (kind, text) by column name for each source and row."""
    cells = pd.read_parquet(f"{folder}/sheet_cells.parquet")
    cells = cells[(cells.sheet == sheet) & cells.value.notna() & (cells.value != "")].sort_values(["source", "row_idx", "col_idx"])
    found, columns = {}, {}
    for c in cells.itertuples():
        if c.row_idx == 0:
            name = headers.get(" ".join(c.value.split()))
            if name and name not in columns.setdefault(c.source, {}).values():
                columns[c.source][c.col_idx] = name
        elif c.col_idx in columns.get(c.source, {}):
            found.setdefault((c.source, int(c.row_idx)), {})[columns[c.source][c.col_idx]] = (c.kind, c.value)
    return found, columns


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_sample_receipts(spark, data_root, sample):
    folder, names = os.path.join(data_root, sample), sheets.RECEIPT_SHEETS[sheets.RECEIPTS]
    found, columns = plain_rows(folder, sheets.RECEIPTS, names)
    keys = [key for key in found if len(columns[key[0]]) == len(names)]

    def text(key, name):
        kind, value = found[key].get(name, (None, None))
        return None if kind == "datetime" and name in ("quantity_kg", "value_eur") else value

    raw = spark.createDataFrame([(k, *(text(key, n) for n in names.values())) for k, key in enumerate(keys)],
                                "receipt_id long, " + ", ".join(f"{n} string" for n in names.values()))
    want = {(*keys[r.receipt_id], *r[1:]) for r in clean_receipts(raw).collect()}
    got = jobs.receipts_from_workbooks(spark, folder).collect()
    assert len(got) == len(want) > 0 and {tuple(r) for r in got} == want


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_sample_orders(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    found, _ = plain_rows(folder, sheets.ORDERS, sheets.ORDER_SHEETS[sheets.ORDERS])
    got = {(r.source, r.row_idx): r.order_no for r in jobs.orders_from_workbooks(spark, folder).collect()}
    assert got == {key: row.get("order_no", (None, None))[1] for key, row in found.items()} and got


def test_no_cells(spark, scratch):
    spark.createDataFrame([], CELLS).write.parquet(f"{scratch}/sheet_cells.parquet")
    assert jobs.receipts_from_workbooks(spark, scratch).count() == 0
    assert sheets.missing_columns(sheets.sheet_layouts(spark.createDataFrame([], CELLS), sheets.ORDER_SHEETS), sheets.ORDER_SHEETS).count() == 0
