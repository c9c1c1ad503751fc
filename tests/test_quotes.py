"""Quote workbooks from header-less cells: header detection, binding, typing and deduplication."""

import datetime as dt

import pytest

from bobina.operators import quote_reports as reports
from bobina.operators import quotes as ops
from bobina.sources.tables import QUOTE_CELLS_SCHEMA

SHEET = ops.QUOTE_SHEET


def cells_df(spark, source, grid, sheet=SHEET, start_row=0):
    """Cells from a list of rows; None leaves a cell out. Numbers become number cells."""
    rows = []
    for r, values in enumerate(grid):
        for c, v in enumerate(values):
            if v is None:
                continue
            if isinstance(v, (int, float)):
                kind, text = "number", repr(float(v)) if isinstance(v, float) else str(v)
            elif isinstance(v, dt.datetime):
                kind, text = "datetime", v.isoformat()
            else:
                kind, text = "text", v
            rows.append((source, sheet, start_row + r, c, kind, text))
    return spark.createDataFrame(rows, QUOTE_CELLS_SCHEMA)


HEADER = ["Impress Type", "g/m2", "Supplier", "Currency", "Current Price", "P.Value (R$/KG)", "Última Atualização de Preço"]


def test_header_detection(spark):
    a = cells_df(spark, "a.xlsx", [["Cotação 2025"], ["supplier", "current price"], HEADER])
    late = cells_df(spark, "late.xlsx", [HEADER], start_row=50)
    none = cells_df(spark, "none.xlsx", [["IMPRESS  TYPE", "x"]])
    got = {r.source: (r.header_row, r.score) for r in ops.detect_header_rows(a.union(late).union(none)).collect()}
    assert got == {"a.xlsx": (2, 3), "late.xlsx": (None, 0), "none.xlsx": (None, 1)}


def test_earliest_row_wins_among_equal_scores(spark):
    grid = [["x"], ["Supplier", "Current Price"], ["Impress Type", "Supplier"]]
    got = ops.detect_header_rows(cells_df(spark, "b.xlsx", grid)).first()
    assert (got.header_row, got.score) == (1, 2)


def names_df(spark, source, headers):
    return spark.createDataFrame([(source, i, h) for i, h in enumerate(headers)], "source string, col_idx int, header string")


def test_alias_binding(spark):
    b = {r.field: r.header for r in ops.conform_quote_schema(names_df(spark, "s", ["Supplier Code", "Fornecedor", "Impress Type"])).collect()}
    assert b["supplier"] == "Supplier Code" and b["paper_type"] == "Impress Type"
    only_m2 = {r.field: r.header for r in ops.conform_quote_schema(names_df(spark, "t", ["Impress Type", "TCO (R$/M2)"])).collect()}
    assert only_m2 == {"paper_type": "Impress Type", "tco_m2": "TCO (R$/M2)"}


def test_promote_names_and_duplicates(spark):
    grid = [["Supplier", "Current Price", "Supplier", None, " Impress\nType "], ["ACME", 5, "x", "y", "offset"]]
    promoted = {r.col_idx: r.header for r in ops.promote_headers(cells_df(spark, "p.xlsx", grid)).collect()}
    assert promoted == {0: "Supplier", 1: "Current Price", 2: "Supplier.1", 3: "Unnamed: 3", 4: "Impress Type"}


def test_offers_costs_and_dedupe(spark):
    grid = [HEADER,
            ["Offset", 90, "ACME", "BRL", "R$ 6,36", 6.0, dt.datetime(2024, 1, 1)],
            ["offset", 90, "Acmé", "brl", 6.36, 6.0, dt.datetime(2024, 3, 1)],
            ["offset", 90, "Acme", "BRL", "6,40", None, None],
            ["couche", 115, "Zeta", "EUR", "sob consulta", 5.0, "15/02/2024"],
            [None, 115, "Zeta", "EUR", 5, 5.0, None],
            ["", 70, "Beta", "USD", 4, "", None]]
    wb = ops.QuoteWorkbooks(cells_df(spark, "q.xlsx", grid))
    offers = {r.row_idx: r for r in wb.offers.collect()}
    assert offers[1].current_price == 6.36 and offers[1].tco_kg == 6.36 and offers[1].pv_kg == 6.0
    assert offers[1].pv_m2 == pytest.approx(0.54) and offers[1].tco_m2 == pytest.approx(6.36 * 0.09)
    assert offers[3].pv_kg is None and offers[3].pv_m2 is None
    assert offers[4].price_updated_at == dt.datetime(2024, 2, 15)
    clean = {r.row_idx for r in wb.clean().collect()}
    assert clean == {1, 2, 3, 6}
    deduped = {r.row_idx: r for r in wb.deduped().collect()}
    assert set(deduped) == {2, 3, 6}
    assert deduped[2].supplier == "acme" and deduped[2].paper_type == "offset" and deduped[2].currency == "brl"
    again = ops.dedupe_quotes(wb.deduped())
    assert sorted(again.collect()) == sorted(wb.deduped().collect())
    audit = reports.quote_audit(wb.headers, wb.offers).first()
    assert (audit.original_count, audit.final_count, audit.removed_count) == (6, 3, 3)
    assert audit.reduction_pct == pytest.approx(50.0)
    summary = reports.quote_summary(wb.deduped()).first()
    # Row 6 has a blank present-value cell: bound, so it stays NULL and is never derived.
    assert (summary.best_pv_kg, summary.best_supplier, summary.paper_types, summary.offers) == (6.0, "acme", "offset", 3)
    ranked = reports.quote_comparison(wb.deduped()).orderBy("rank").collect()
    assert [r.row_idx for r in ranked] == [2, 6, 3]


def test_missing_price_column_falls_back_to_tco(spark):
    grid = [["Impress Type", "Supplier", "TCO (R$/KG)", "g/m2"], ["offset", "A", 5.0, 90], ["offset", "B", None, 90]]
    wb = ops.QuoteWorkbooks(cells_df(spark, "t.xlsx", grid))
    rows = {r.row_idx: r for r in wb.clean().collect()}
    assert set(rows) == {1} and rows[1].pv_kg == 5.0 and rows[1].pv_m2 == pytest.approx(0.45)


def test_assumptions(spark):
    grid = [[None, "Premissas"]] + [[None] * 3 for _ in range(3)] + [[None, "EU", "0,4893"], [None, "CN", 0.507]]
    rows = cells_df(spark, "a.xlsx", grid, sheet=ops.ASSUMPTIONS_SHEET)
    got = ops.extract_assumptions(rows).first()
    assert (got.freight_eu, got.freight_cn, got.usd_brl) == (0.4893, 0.507, None)


def test_facets_offer_what_earlier_selections_leave(spark):
    offers = spark.createDataFrame([
        ("offset", 1250.5, "b", "EUR", 20.0), ("offset", 1250.0, "B", "USD", None), ("offset", 90.0, "b", "EUR", 3.0),
        ("couche", 70.0, "c", "BRL", 5.0), (None, 60.0, "d", "BRL", 6.0),
    ], "paper_type string, gsm double, supplier string, currency string, lot_ton double")
    got = {(r.facet, r.position): r.display for r in reports.quote_facets(offers, {"paper_type": ["offset"]}).collect()}
    assert got == {
        ("paper_type", 1): "couche", ("paper_type", 2): "offset", ("gsm", 1): "90", ("gsm", 2): "1.250",
        ("supplier", 1): "B", ("supplier", 2): "b", ("currency", 1): "EUR", ("currency", 2): "USD",
        ("lot_ton", 1): "3", ("lot_ton", 2): "20",
    }
