"""Receipt cleaning and reports on small hand-built receipt books."""

import datetime as dt

import pytest

from bobina.operators import receipts as ops
from bobina.sources.tables import MissingColumnsError, RECEIPTS_SCHEMA


def receipts_df(spark, rows):
    names = RECEIPTS_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RECEIPTS_SCHEMA)


def receipt(i, **cells):
    base = {"receipt_id": i, "source_file": "PAPER_BASE_BU001_2025.xlsx", "row_idx": i,
            "supplier_name": "100001 / Papel Sul", "mat_description": " OFFSET 90G ", "material_group": "OFFSET",
            "quantity_kg": "1000", "value_eur": "1.500,00", "month_year": "03.2025"}
    base.update(cells)
    return base


def test_cleaning_rules(spark):
    rows = [receipt(1), receipt(2, quantity_kg="0"), receipt(3, value_eur="-5"), receipt(4, month_year="TBD"),
            receipt(5, supplier_name=None), receipt(6, supplier_name="   "), receipt(7, quantity_kg="1.234.567"),
            receipt(8, mat_description=None, month_year="45306")]
    got = {r.receipt_id: r for r in ops.clean_receipts(receipts_df(spark, rows)).collect()}
    assert set(got) == {1, 8}
    assert got[1].supplier == "Papel Sul" and got[1].supplier_code == "100001"
    assert got[1].mat_description == "OFFSET 90G" and got[1].eur_per_kg == 1.5
    assert (got[1].month_date, got[1].year, got[1].month) == (dt.date(2025, 3, 1), 2025, 3)
    assert got[8].mat_description is None and got[8].month_date == dt.date(2024, 1, 1)


def test_missing_sheet_column_fails(spark):
    df = receipts_df(spark, [receipt(1)]).drop("value_eur", "month_year")
    with pytest.raises(MissingColumnsError, match="value_eur, month_year"):
        ops.clean_receipts(df)


def test_grid_fills_twelve_months(spark):
    clean = ops.clean_receipts(receipts_df(spark, [receipt(1), receipt(2, quantity_kg="500")]))
    grid = ops.monthly_volume_grid(clean).orderBy("month").collect()
    assert [r.label for r in grid] == ["jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set", "out", "nov", "dez"]
    assert grid[2].quantity_ton == 1.5 and grid[2].eur_per_kg == pytest.approx(2.0)
    assert all(r.quantity_ton == 0 and r.eur_per_kg is None for r in grid if r.month != 3)


def test_period_slices_and_ranking(spark):
    rows = [receipt(1, month_year="05/2025", supplier_name="100001 / A", quantity_kg="300"),
            receipt(2, month_year="05/2025", supplier_name="100002 / B", quantity_kg="100"),
            receipt(3, month_year="05/2025", supplier_name="100001 / A", quantity_kg="100"),
            receipt(4, month_year="01/2025", supplier_name="100002 / B", quantity_kg="50"),
            receipt(5, month_year="12/2024", supplier_name="100003 / C", quantity_kg="999")]
    clean = ops.clean_receipts(receipts_df(spark, rows))
    assert sorted(r.receipt_id for r in ops.receipts_latest_month(clean).collect()) == [1, 2, 3]
    assert sorted(r.receipt_id for r in ops.receipts_year_to_date(clean).collect()) == [1, 2, 3, 4]
    ranking = ops.supplier_ranking(ops.receipts_latest_month(clean)).orderBy("rank").collect()
    assert [(r.supplier, r.quantity_kg, r.share_pct, r.rank) for r in ranking] == [("A", 400.0, 80.0, 1), ("B", 100.0, 20.0, 2)]
    text = ops.format_supplier_ranking(ops.supplier_ranking(ops.receipts_year_to_date(clean))).collect()
    assert {r.supplier: r.share_text for r in text} == {"A": "72,7", "B": "27,3"}


def test_summary_on_empty_input(spark):
    clean = ops.clean_receipts(receipts_df(spark, [receipt(1, quantity_kg="0")]))
    s = ops.receipt_summary(clean).first()
    assert (s.quantity_ton, s.value_eur, s.eur_per_kg, s.suppliers, s.latest_month) == (0.0, 0.0, None, 0, None)
