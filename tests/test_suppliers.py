"""One supplier list from made-up order lines, receipts and quotes."""

import os

from bobina.operators import suppliers
from bobina.plans import jobs, orders, quotes, receipts

RECEIPTS = "supplier_name string, mat_description string, material_group string, quantity_kg string, value_eur string, month_year string"


def linked(spark, orders, receipts, offers):
    rows = [(name, "M", "G", kg, "10", "01.2024") for name, kg in receipts]
    labels = suppliers.supplier_labels(
        spark.createDataFrame(orders, "supplier_name string, pos_value string"), spark.createDataFrame(rows, RECEIPTS),
        spark.createDataFrame([(o,) for o in offers], "supplier string")).cache()
    members = suppliers.supplier_map(labels).cache()
    master = {r.supplier: r[1:] for r in suppliers.supplier_master(labels, members).collect()}
    return {(r.kind, r.value): r.supplier for r in members.collect()}, master


def test_names_that_share_codes_are_one_supplier(spark):
    members, master = linked(
        spark,
        [("Papel Sul", "5"), ("PAPEL  SÚL ", "7.5"), ("Other", None), (None, "3"), ("  ", "3")],
        [("100001 / Zeta", "10"), ("100001 - Papel Sul", "20"), ("100002 / zeta", "30"), ("100002 / Alfa", "0"), ("100003 / 纸", "9"),
         ("100002 / 纸", "4"), ("12345 / Short", "1"), (" zeta", "2")],
        ["Alfa", "alfa", "Offer only"])
    assert members == {("name", "papel sul"): "alfa", ("name", "zeta"): "alfa", ("name", "alfa"): "alfa", ("code", "100001"): "alfa",
                       ("code", "100002"): "alfa", ("name", "other"): "other", ("name", "12345 / short"): "12345 / short",
                       ("name", "offer only"): "offer only"}
    assert master == {"alfa": (3, 2, 2, 12.5, 66.0, 50.0, 2), "other": (1, 0, 1, 0.0, 0.0, 0.0, 0),
                      "12345 / short": (1, 0, 0, 0.0, 1.0, 10.0, 0), "offer only": (1, 0, 0, 0.0, 0.0, 0.0, 1)}


def test_long_chains_and_empty_tables(spark):
    chain = [(f"{100000 + k} / n{k + d:03}", "1") for k in range(40) for d in (0, 1)]
    members, master = linked(spark, [], chain, [])
    assert set(members.values()) == {"n000"} and master == {"n000": (41, 40, 0, 0.0, 80.0, 800.0, 0)}
    assert linked(spark, [], [], []) == ({}, {})


def test_totals_on_the_sample(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    master = spark.read.parquet(jobs.run_supplier_master(spark, folder, scratch)["suppliers"]).toPandas()
    assert master.supplier.is_unique
    named = orders.po_lines(spark, folder).where("trim(supplier_name) <> ''").count()
    assert master.order_lines.sum() == named
    assert master.offers.sum() == quotes.workbooks(spark, folder).clean().where("trim(supplier) <> ''").count()
    kept = receipts.clean(spark, folder).toPandas()
    assert abs(master.received_kg.sum() - kept.quantity_kg.sum()) < 1e-3
