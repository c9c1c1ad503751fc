"""Latest order positions and their reports, worked out by hand on made-up order lines."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from bobina.operators import positions
from bobina.operators.orders import prepare_order_lines
from bobina.plans import orders
from bobina.sources.tables import PAYMENT_TERMS_SCHEMA, SUPPLIER_GROUPS_SCHEMA


def lines(spark, rows):
    """Order lines from dicts; what a row leaves out is NULL."""
    names = sorted({k for r in rows for k in r} - {"line_id", "pos_no"})
    schema = "line_id long, pos_no int" + "".join(f", {n} string" for n in names)
    return spark.createDataFrame([(r.get("line_id"), r.get("pos_no", 10), *(r.get(n) for n in names)) for r in rows], schema)


def prepared(spark, rows, extra=()):
    groups = spark.createDataFrame([], SUPPLIER_GROUPS_SCHEMA)
    terms = spark.createDataFrame([(1, "T30", "30 days", "30"), (2, "T9", "long", "3651")], PAYMENT_TERMS_SCHEMA)
    return prepare_order_lines(positions.latest_positions(lines(spark, rows)), groups, terms,
                               columns=(*positions.CURRENT_COLUMNS, *extra))


def test_newest_extract_wins_in_any_order(spark):
    rows = [dict(line_id=9, order_no="A", source_file="T001_X_202401.xlsx", open_qty="5"),
            dict(line_id=3, order_no="A", source_file="T001_X_202402.xlsx", open_qty="2"),
            dict(line_id=4, order_no="A", source_file="T001_X_202402.xlsx", open_qty="1"),
            dict(line_id=99, order_no="A", source_file="by hand.xlsx", open_qty="7"),
            dict(line_id=5, order_no="A", pos_no=20, source_file="202412.xlsx.bak"),
            dict(line_id=6, order_no="a", source_file=None)]
    want = {("A", 10, 4, 1.0, "202402", 4), ("A", 20, 5, 0.0, None, 1), ("a", 10, 6, 0.0, None, 1)}
    for seed in range(3):
        random.Random(seed).shuffle(rows)
        got = prepared(spark, rows).collect()
        assert {(r.order_no, r.pos_no, r.line_id, r.open_qty, r.extract_month, r.snapshots) for r in got} == want


def test_snapshots_add_up_to_the_lines(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    current = orders.current_order_positions(spark, folder)
    assert current.agg(F.sum("snapshots")).first()[0] == orders.po_lines(spark, folder).count()
    assert current.count() == current.select("order_no", "pos_no").distinct().count()


def test_otif(spark):
    def row(k, promised, delivered, got="10", desired=None):
        return dict(line_id=k, order_no=str(k), supplier_name="A", conf_date=promised, desired_date=desired,
                    delivery_date=delivered, order_qty="10", delivered_qty=got)

    rows = [row(1, "2024-01-10", "2024-01-10 18:00:00"), row(2, "2024-01-10", "2024-01-14"), row(3, None, "2024-01-09", "9", "2024-01-10"),
            row(4, None, "2024-01-09"), row(5, "2024-01-10", None)]
    got = positions.supplier_otif(prepared(spark, rows)).collect()
    assert [tuple(r) for r in got] == [("A", 3, 2, 2, 1, pytest.approx(100 / 3), 1.0)]


def test_payment_forecast(spark):
    def row(k, conf, terms, desired=None, value="100"):
        return dict(line_id=k, order_no=str(k), currency="EUR", conf_date=conf, desired_date=desired, payment_terms=terms,
                    pos_value=value, order_qty="10", open_qty="5")

    rows = [row(1, "2026-05-10", "T30"), row(2, None, "T30", "2026-08-02"), row(3, None, "T30"), row(4, "2026-05-10", "T9"),
            row(5, "2026-05-10", "?"), row(6, "2026-07-01", "T30", value="-20")]
    got = {(r.due_month, r.currency): (r.positions, r.amount) for r in positions.payment_forecast(prepared(spark, rows), dt.datetime(2026, 7, 1)).collect()}
    assert got == {("2026-07", "EUR"): (2, 40.0), ("2026-09", "EUR"): (1, 50.0), (None, "EUR"): (3, 150.0)}


def test_cheapest_supplier(spark):
    def row(k, supplier, price, qty="10", part="P"):
        return dict(line_id=k, order_no=str(k), supplier_name=supplier, part_no=part, price_hc=price, order_qty=qty, order_date="2024-02-01")

    rows = [row(1, "Á", "5"), row(2, "B ", "5"), row(3, "b", "3"), row(4, "C", "0"), row(5, None, "1"), row(6, "A", "9", part="Q"),
            row(7, "ã", "2", part="Q")]
    got = [tuple(r) for r in positions.cheapest_supplier_savings(prepared(spark, rows)).collect()]
    assert got == [("P", 2024, 2, "b", 4.0, 30.0, 130.0, pytest.approx(10.0), pytest.approx(1000 / 130))]
