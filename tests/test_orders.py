"""Order-line preparation and reports on small hand-built extracts."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from bobina.operators import order_reports as reports
from bobina.operators import orders as ops
from bobina.operators import prices
from bobina.operators.ranking import exact, ranked
from bobina.sources.tables import PO_LINES_SCHEMA, PAYMENT_TERMS_SCHEMA, SUPPLIER_GROUPS_SCHEMA

AS_OF = dt.datetime(2026, 7, 1)


def lines_df(spark, rows):
    """Order lines from dicts; absent cells are NULL."""
    names = PO_LINES_SCHEMA.fieldNames()
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, PO_LINES_SCHEMA)


def line(i, **cells):
    base = {"line_id": i, "source_file": "T001_BU001_202601.xlsx", "row_idx": i, "order_no": f"45{i:08d}",
            "pos_no": 10, "order_qty": "10", "open_qty": "0", "delivered_qty": "10", "pos_value": "100"}
    base.update(cells)
    return base


@pytest.fixture()
def lookups(spark):
    groups = spark.createDataFrame(
        [(1, "250", "Papel"), (2, " 250 ", "Duplicado"), (3, "300.0", None), (4, "400", "Frete")],
        SUPPLIER_GROUPS_SCHEMA)
    terms = spark.createDataFrame(
        [(1, "Z030", "30 dias", "30"), (2, "Z030", "outro", "99"), (3, "Z060", "60 dias", " 60.0 "),
         (4, "N090", "entrega", "n/a")], PAYMENT_TERMS_SCHEMA)
    return groups, terms


def prepared(spark, rows, lookups):
    groups, terms = lookups
    return ops.prepare_order_lines(lines_df(spark, rows), groups, terms, AS_OF)


def by_id(df):
    return {r["line_id"]: r for r in df.collect()}


def test_lookups_strip_codes_and_keep_first_row(spark, lookups):
    rows = [line(1, supplier_group="250.0", payment_terms="Z030"), line(2, supplier_group=" 250"),
            line(3, supplier_group="300", payment_terms="Z060"), line(4, supplier_group=None, payment_terms="N090"),
            line(5, supplier_group="999", payment_terms="z030")]
    got = by_id(prepared(spark, rows, lookups))
    assert got[1].supplier_group == "Papel" and got[1].maturity_days == 30.0 and got[1].term_description == "30 dias"
    assert got[2].supplier_group == "Papel"
    assert got[3].supplier_group == "Sem grupo" and got[3].maturity_days == 60.0
    assert got[4].supplier_group == "Sem grupo" and got[4].maturity_days is None and got[4].term_description == "entrega"
    assert got[5].supplier_group == "Sem grupo" and got[5].term_description is None
    assert len(got) == 5


def test_measures_and_defaults(spark, lookups):
    rows = [line(1, order_qty="0", open_qty="5", pos_value="100"),
            line(2, order_qty="8", open_qty="2", delivered_qty="10", pos_value="80"),
            line(3, order_qty=None, open_qty=None, delivered_qty=None, pos_value="n/a"),
            line(4, order_qty="4", open_qty="4", delivered_qty="0", pos_value="-40", order_date="45292")]
    got = by_id(prepared(spark, rows, lookups))
    assert (got[1].open_value, got[1].fill_rate, got[1].is_open) == (0.0, None, True)
    assert (got[2].open_value, got[2].fill_rate) == (20.0, 1.25)
    assert (got[3].spend, got[3].order_qty, got[3].open_value, got[3].fill_rate) == (0.0, 0.0, 0.0, None)
    assert (got[4].open_value, got[4].order_month, got[4].order_year) == (-40.0, "2024-01", 2024)
    assert got[1].supplier_name == "N/A" and got[1].buyer == "N/A" and got[1].part_no == "N/A"


def test_delivery_status(spark, lookups):
    rows = [line(1, open_qty="1", conf_date="2026-06-30 12:00:00"),
            line(2, open_qty="1", conf_date="2026-07-01 00:00:00"),
            line(3, open_qty="1", conf_date=None, desired_date="2026-01-01 00:00:00"),
            line(4, open_qty="1", conf_date="2026-05-01 00:00:00", desired_date="2026-04-01 00:00:00"),
            line(5, open_qty="0", conf_date="2026-05-01 00:00:00")]
    got = by_id(prepared(spark, rows, lookups))
    assert (got[1].is_overdue, got[1].days_late) == (True, 0)
    assert (got[2].is_overdue, got[2].days_late) == (False, 0)
    assert (got[3].is_overdue, got[3].is_risk) == (False, False)
    assert (got[4].is_overdue, got[4].days_late, got[4].is_risk) == (True, 61, True)
    assert (got[5].is_open, got[5].is_overdue) == (False, False)


def test_payment_days_three_ways(spark, lookups):
    rows = [line(1, pos_value="100", payment_terms="Z030", supplier_name="S"),
            line(2, pos_value="300", payment_terms="Z060", supplier_name="S"),
            line(3, pos_value="100", payment_terms="XXX", supplier_name="S")]
    p = prepared(spark, rows, lookups)
    assert reports.spend_summary(p).first().pmp == pytest.approx(42.0)
    assert reports.supplier_scorecard(p).first().pmp == pytest.approx(45.0)
    weighted = reports.payment_days_by_supplier(p).first()
    assert (weighted.spend, weighted.pmp, weighted.orders) == (400.0, pytest.approx(52.5), 2)


def test_abc_classes(spark, lookups):
    def classes(spends):
        rows = [line(i, supplier_name=f"S{i}", pos_value=str(v)) for i, v in enumerate(spends)]
        got = reports.abc_suppliers(prepared(spark, rows, lookups)).orderBy("rank").collect()
        return [r.abc for r in got], got

    assert classes([80, 15, 5])[0] == ["A", "B", "C"]
    assert classes([100])[0] == ["C"]
    abc, rows = classes([0, 0])
    assert abc == ["A", "A"] and all(r.share == 0 and r.cum_share == 0 for r in rows)
    assert [r.supplier_name for r in rows] == ["S0", "S1"]


def test_backlog_aging_buckets(spark, lookups):
    days = [0, 7, 8, 60, 61]
    rows = [line(i, open_qty="10", order_qty="10", pos_value="10",
                 conf_date=(AS_OF - dt.timedelta(days=d)).strftime("%Y-%m-%d %H:%M:%S")) for i, d in enumerate(days)]
    rows.append(line(9, open_qty="0", pos_value="1000", conf_date="2020-01-01 00:00:00"))
    got = {r.bucket: r.open_value for r in reports.backlog_aging(prepared(spark, rows, lookups)).collect()}
    assert got == {"Em dia": 10.0, "1-7": 10.0, "8-15": 10.0, "16-30": 0.0, "31-60": 10.0, ">60": 10.0}


def test_price_changes_rules(spark, lookups):
    rows = [line(1, part_no="A", price_hc="10", order_date="2024-01-01 00:00:00"),
            line(2, part_no="A", price_hc="12", order_date="2024-01-02 00:00:00"),
            line(3, part_no="A", price_hc="12", order_date="2024-01-03 00:00:00"),
            line(4, part_no="B", price_hc="0", order_date="2024-01-01 00:00:00"),
            line(5, part_no="B", price_hc="5", order_date="2024-01-02 00:00:00"),
            line(6, part_no="C", price_hc="7", order_date="2024-01-01 00:00:00"),
            line(7, part_no="C", price_hc="7", order_date="2024-01-01 00:00:00"),
            line(8, part_no="D", price_hc="4", order_date="2024-01-01 00:00:00"),
            line(9, part_no="D", price_hc="5", order_date="2024-01-01 00:00:00")]
    got = {r.part_no: r for r in prices.price_changes(prepared(spark, rows, lookups)).collect()}
    assert set(got) == {"A", "D"}
    assert got["A"].change_pct == 0.0 and got["A"].prev_price == 12.0
    assert got["D"].change_pct == pytest.approx(0.25)


def test_follow_up_order(spark, lookups):
    rows = [line(1, open_qty="5", pos_value="50", conf_date="2026-06-01 00:00:00"),
            line(2, open_qty="5", pos_value="90", conf_date=None),
            line(3, open_qty="5", pos_value="10", conf_date="2026-05-01 00:00:00"),
            line(4, open_qty="5", pos_value="20", conf_date="2026-06-01 00:00:00"),
            line(5, open_qty="0", pos_value="999")]
    got = reports.follow_up_list(prepared(spark, rows, lookups)).orderBy("rank").collect()
    assert [r.line_id for r in got] == [3, 1, 4, 2]
    assert [r.rank for r in got] == [1, 2, 3, 4]


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 5)), min_size=1, max_size=60))
def test_ranked_matches_window(spark, rows):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "id int, g string, v int")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = ranked(df, order, partition_by=["g"], running={"cum": exact(F.col("v"))}, slices=3)
    w = Window.partitionBy("g").orderBy(*order)
    expected = df.withColumn("rank", F.row_number().over(w)).withColumn(
        "cum", F.sum(exact(F.col("v"))).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    key = lambda r: r.id
    assert sorted([(r.id, r.rank, r.cum) for r in got.collect()], key=lambda t: t[0]) == sorted(
        [(r.id, r.rank, r.cum) for r in expected.collect()], key=lambda t: t[0])


def test_reports_survive_repartitioning(spark, lookups):
    rows = [line(i, supplier_name=f"S{i % 7}", pos_value=str(10 + i * 3), open_qty=str(i % 3),
                 order_date=f"2025-0{1 + i % 9}-01 00:00:00") for i in range(40)]
    p = prepared(spark, rows, lookups)
    a = sorted(reports.abc_suppliers(p).collect())
    b = sorted(reports.abc_suppliers(p.repartition(5)).collect())
    assert a == b
    aging = reports.backlog_aging(p).agg(F.sum("open_value")).first()[0]
    assert aging == pytest.approx(reports.spend_summary(p).first().open_value)
