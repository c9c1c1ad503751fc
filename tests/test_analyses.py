"""Price, spend and data quality analyses: worked examples on made-up rows, and plain versions on the samples."""

import datetime as dt
import os
import re
import subprocess
import sys

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bobina.operators import extract_quality, order_reports, paid_prices, prices, spend_bridge
from bobina.operators.ranking import ranked
from bobina.plans import jobs, orders, quotes, receipts

DAY = dt.datetime(2024, 1, 1)


def test_price_change_of_the_same_supplier(spark):
    rows = [(1, "P", "A", DAY, 10.0), (2, "P", "B", DAY, 99.0), (3, "P", "A", DAY, 12.0), (4, "P", "A", DAY + dt.timedelta(1), 12.0),
            (5, "Q", "A", DAY, 0.0), (6, "Q", "A", DAY, 5.0), (7, "P", "A", None, 1.0), (8, "P", "A", DAY, None)]
    got = prices.price_history_by_supplier(spark.createDataFrame(
        rows, "line_id long, part_no string, supplier_name string, order_date timestamp_ntz, price_hc double")).collect()
    assert {r.line_id: (r.seq, r.prev_price, r.change_brl, r.change_pct and round(r.change_pct, 9)) for r in got} == {
        1: (1, None, None, None), 2: (1, None, None, None), 3: (2, 10.0, 2.0, 0.2), 4: (3, 12.0, 0.0, 0.0), 5: (1, None, None, None),
        6: (2, 0.0, 5.0, None)}


@pytest.mark.parametrize("slices", [1, 3, 40])
def test_row_before_across_slices_equals_a_plain_window(spark, slices):
    rows = [(k % 7 % 3, (k * 37) % 400, float(k) if k % 5 else None) for k in range(400)]
    df = spark.createDataFrame(rows, "g int, at int, x double").repartition(5)
    got = ranked(df, [F.col("at")], ["g"], slices=slices, previous={"x0": "x", "at0": "at"})
    plain = Window.partitionBy("g").orderBy("at")
    want = df.withColumns({"rank": F.row_number().over(plain), "x0": F.lag("x").over(plain), "at0": F.lag("at").over(plain)})
    columns = ("g", "at", "x", "rank", "x0", "at0")
    assert sorted(map(str, got.select(*columns).collect())) == sorted(map(str, want.select(*columns).collect()))


def test_temporary_tables_end_with_the_session(scratch):
    code = f"""
from pyspark.sql import SparkSession, functions as F
from bobina.operators.ranking import ranked
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", {scratch!r}).getOrCreate())
assert ranked(spark.range(9), [F.col("id")]).count() == 9
"""
    subprocess.run([sys.executable, "-c", code], check=True, capture_output=True)
    assert [f for _, _, files in os.walk(scratch) for f in files] == []


def test_spend_bridge(spark):
    rows = [("P", 2022, 100.0, 10.0), ("P", 2023, 180.0, 15.0), ("N", 2023, 50.0, 5.0), ("G", 2022, 30.0, 3.0), ("Z", 2022, 5.0, 0.0),
            ("Z", 2023, 7.0, 1.0), ("P", 2025, 20.0, 2.0), ("X", None, 9.0, 9.0)]
    lines = spark.createDataFrame(rows, "part_no string, order_year int, spend double, order_qty double")
    bridge = spend_bridge.spend_bridge(spend_bridge.part_years(lines.union(lines)))
    got = {(r.part_no, r.order_year): tuple(round(r[e], 6) for e in spend_bridge.EFFECTS) for r in bridge.collect()}
    assert got == {("P", 2023): (60.0, 100.0, 0.0), ("N", 2023): (0.0, 0.0, 100.0), ("G", 2023): (0.0, 0.0, -60.0), ("Z", 2023): (0.0, 0.0, 4.0),
                   ("P", 2024): (0.0, 0.0, -360.0), ("N", 2024): (0.0, 0.0, -100.0), ("Z", 2024): (0.0, 0.0, -14.0), ("P", 2025): (0.0, 0.0, 40.0)}


def test_spend_bridge_adds_up_on_the_sample(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    paths = jobs.run_spend_bridge(spark, folder, scratch)
    for r in spark.read.parquet(paths["bridge"]).collect():
        assert r.price_effect + r.volume_effect + r.other_effect == pytest.approx(r.spend - r.prev_spend, abs=1e-6, rel=1e-9)
    by_year = {r.order_year: r.total_spend for r in orders.spend_summary_by_year(spark, folder).collect()}
    years = {r.order_year: r for r in spark.read.parquet(paths["years"]).collect()}
    assert years and all(r.spend == pytest.approx(by_year[y]) and r.prev_spend == pytest.approx(by_year[y - 1]) for y, r in years.items())


def test_extract_quality(spark):
    lines = spark.createDataFrame([("f", 1, "31/02/2025", "5", " "), ("f", 2, "45321", "n/a", None), ("g", 1, None, "-3", "0")],
                                  "source_file string, row_idx int, order_date string, order_qty string, price string")
    books = spark.createDataFrame([("f", 7, "-", "1.580,21", "13/2024"), ("f", 8, "", "x", "01/2024")],
                                  "source_file string, row_idx int, quantity_kg string, value_eur string, month_year string")
    bad = extract_quality.unreadable_cells(lines, books)
    assert {tuple(r) for r in bad.collect()} == {
        ("orders", "f", 1, "order_date", "31/02/2025"), ("orders", "f", 2, "order_qty", "n/a"), ("receipts", "f", 7, "quantity_kg", "-"),
        ("receipts", "f", 7, "month_year", "13/2024"), ("receipts", "f", 8, "value_eur", "x")}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in extract_quality.extract_quality(lines, books, bad).collect()}
    assert len(got) == 2 * len(extract_quality.ORDER_FIELDS) + 3
    assert got["orders", "f", "order_date"] == (2, 0, 1, 50.0) and got["orders", "f", "price"] == (2, 2, 0, 0.0)
    assert got["orders", "g", "order_date"] == (1, 1, 0, 0.0) and got["receipts", "f", "quantity_kg"] == (2, 1, 1, 50.0)


def test_abc_report(spark):
    suppliers = spark.createDataFrame([("A", -0.4, 1200, 3, 0.1234, -0.0001, "A", 1)],
                                      "supplier_name string, spend double, orders long, lines long, share double, cum_share double, abc string, rank long")
    items = spark.createDataFrame([("P", "n", 1234.5, 1, 2, 2.5, 0.0, 1.0, "C", 1)],
                                  "part_no string, part_name string, spend double, orders long, lines long, avg_price double, share double, cum_share double, abc string, rank long")
    got = {r.report: r for r in order_reports.abc_report(suppliers, items).collect()}
    assert tuple(got["suppliers"]) == ("suppliers", 1, "A", None, None, "R$ -0", "1.200", "3", "12,3%", "-0,0%", "A", None)
    assert tuple(got["items"]) == ("items", 1, None, "P", "n", "R$ 1.234", "1", "2", "0,0%", "100,0%", "C", 2.5)


def offer(row, supplier="acme", gsm=90.0, paper="offset", tco=12.0, day=DAY, source="w1"):
    return source, row, paper, gsm, supplier, tco, day


OFFERS = "source string, row_idx int, paper_type string, gsm double, supplier string, tco_kg double, price_updated_at timestamp_ntz"


def test_latest_quote_before_the_receipt(spark):
    feb, end = dt.datetime(2024, 2, 10), dt.datetime(2024, 2, 29, 23, 59)
    offers = [offer(1), offer(2, tco=18.0, day=feb), offer(3, tco=24.0, day=end, source="w2"), offer(9, tco=6.0, day=end), offer(4, gsm=90.5),
              offer(5, gsm=100.0, day=feb, source="no rate"), offer(6, gsm=115.0, paper="couche"), offer(7, supplier="", gsm=120.0), offer(8, gsm=75.0, day=None)]
    rates = spark.createDataFrame([("w1", 6.0), ("w2", 6.0), ("no rate", 0.0)], "source string, eur_brl double")
    timeline = paid_prices.quote_timeline(spark.createDataFrame(offers, OFFERS), rates)
    texts = [("Papel OFFSET  90g", 1), ("papel offset 90g", 2), ("papel offset 90g", 3), ("offset 190g", 3), ("offset 100g", 3), ("couché offset 115g 90g", 3),
             (None, 3), ("offset 90g", 12)]
    clean = spark.createDataFrame([(k, "ACMÉ", t, dt.date(2023 if m == 12 else 2024, m, 1), 10.0, 3.0) for k, (t, m) in enumerate(texts)],
                                  "receipt_id long, supplier string, mat_description string, month_date date, quantity_kg double, eur_per_kg double")
    got = {r.receipt_id: (r.quote_source, r.quote_row_idx, r.quoted_eur_kg, r.overpaid_eur) for r in paid_prices.quoted_vs_paid(clean, timeline).collect()}
    none = (None,) * 4
    assert got == {0: ("w1", 1, 2.0, 10.0), 1: ("w1", 9, 1.0, 20.0), 2: ("w1", 9, 1.0, 20.0), 3: none, 4: none, 5: ("w1", 9, 1.0, 20.0), 6: none, 7: none}


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_quoted_vs_paid_equals_all_pairs(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    rates = {r.source: r.eur_brl for r in quotes.extract_assumptions(spark, folder).collect() if (r.eur_brl or 0) > 0}
    offers = [o for o in quotes.dedupe_quotes(spark, folder).collect()
              if o.supplier and o.paper_type and o.tco_kg is not None and o.source in rates and o.price_updated_at and o.gsm and o.gsm % 1 == 0]
    from bobina.functions.text import normalize_key
    clean = receipts.clean(spark, folder).withColumns({"s": normalize_key(F.col("supplier")), "m": normalize_key(F.col("mat_description"))}).collect()
    got = {r.receipt_id: r for r in jobs.quoted_vs_paid(spark, folder).collect()}
    assert len(got) == len(clean)
    matched = 0
    for r in clean:
        after = (r.month_date + dt.timedelta(31)).replace(day=1)
        fits = [o for o in offers if o.supplier == r.s and o.paper_type in r.m and re.search(rf"(^| ){int(o.gsm)}g( |$)", r.m)
                and o.price_updated_at.date() < after]
        best = min(fits, key=lambda o: (-o.price_updated_at.timestamp(), o.source, o.row_idx), default=None)
        g, matched = got[r.receipt_id], matched + bool(fits)
        assert (g.quote_source, g.quote_row_idx) == ((best.source, best.row_idx) if best else (None, None))
        assert g.quoted_eur_kg == (pytest.approx(best.tco_kg / rates[best.source]) if best else None)
    assert matched
