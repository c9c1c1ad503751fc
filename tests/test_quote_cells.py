"""Quote cells without a value, tied suppliers and tables in several files, worked out by hand."""

import os

from bobina.operators.quote_reports import supplier_mean_tco
from bobina.operators.quotes import QUOTE_SHEET, promote_headers
from bobina.plans import quotes
from bobina.streaming.orders import monthly_spend_stream
from bobina.plans.orders import monthly_spend


def cells(spark, rows):
    return spark.createDataFrame([("a.xlsx", QUOTE_SHEET, r, c, "text", v) for r, c, v in rows],
                                 "source string, sheet string, row_idx int, col_idx int, kind string, value string")


def test_cells_without_value_stay(spark, scratch):
    table = cells(spark, [(0, 0, "Impress Type"), (0, 1, "Supplier"), (0, 2, "Current Price"), (0, 3, ""),
                          (1, 0, "Offset"), (1, 1, "A"), (1, 2, None), (1, 3, "x"), (1, 4, None), (1, 5, ""),
                          (2, 0, ""), (2, 2, None)])
    got = {(r.row_idx, r.col_idx): (r.header, r.value) for r in promote_headers(table).collect()}
    assert got == {(1, 0): ("Impress Type", "Offset"), (1, 1): ("Supplier", "A"), (1, 2): ("Current Price", None),
                   (1, 3): ("Unnamed: 3", "x"), (1, 4): ("Unnamed: 4", None), (1, 5): ("Unnamed: 5", "")}
    table.write.parquet(f"{scratch}/quote_cells.parquet")
    assert [(r.row_idx, r.field, r.amount) for r in quotes.parse_quote_amounts(spark, scratch).collect()] == [(1, "current_price", None)]
    assert [(r.original_count, r.final_count) for r in quotes.quote_audit(spark, scratch).collect()] == [(1, 0)]


def test_equal_means_tie_by_supplier(spark):
    prices = [0.1, 0.2, 0.3]
    rows = [("w", "b", p) for p in prices] + [("w", "a", p) for p in reversed(prices)]
    got = supplier_mean_tco(spark.createDataFrame(rows, "source string, supplier string, tco_kg double").coalesce(1)).collect()
    assert sorted((r["rank"], r.supplier) for r in got) == [(1, "a"), (2, "b")] and got[0].mean_tco_kg == got[1].mean_tco_kg


def test_stream_reads_tables_in_several_files(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    spark.read.parquet(f"{folder}/po_lines.parquet").repartition(3).write.parquet(f"{scratch}/po_lines.parquet")
    expected = sorted(map(str, monthly_spend(spark, folder).collect()))
    assert sorted(map(str, monthly_spend_stream(spark, scratch).collect())) == expected
    assert sorted(map(str, monthly_spend_stream(spark, folder).collect())) == expected
