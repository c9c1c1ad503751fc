"""Queries without reference SQL: approximate counts, spelling groups, workbooks without header."""

import os

import pytest
from pyspark.sql import functions as F

from bobina.functions.text import normalize_key
from bobina.plans import orders, quotes


def test_approximate_summary_is_close(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = orders.spend_summary(spark, folder).first().asDict()
    approx = orders.spend_summary_approx(spark, folder).first().asDict()
    for key in ("orders", "suppliers", "parts"):
        assert approx[key] >= 0 and abs(approx[key] - exact[key]) <= 0.05 * exact[key]
    for key in ("total_spend", "open_value", "overdue_value", "open_lines", "overdue_lines", "fill_rate", "pmp", "import_share"):
        assert approx[key] == exact[key]


def test_supplier_spellings(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = orders.supplier_spellings(spark, folder).collect()
    names = [tuple(r) for r in spark.read.parquet(os.path.join(folder, "po_lines.parquet"))
             .select("supplier_name").where(F.col("supplier_name").isNotNull()).distinct()
             .select("supplier_name", normalize_key(F.col("supplier_name"))).collect()]
    groups = {}
    for name, key in names:
        groups.setdefault(key, []).append(name)
    expected = {(k, n) for k, ns in groups.items() if len(ns) > 1 for n in ns}
    assert {(r.supplier_key, r.supplier_name) for r in got} == expected
    assert all(r.spellings == len(groups[r.supplier_key]) for r in got)


def test_workbooks_without_header(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    missing = {r.source for r in quotes.workbooks_without_header(spark, folder).collect()}
    headers = {r.source: r.header_row for r in quotes.detect_header_rows(spark, folder).collect()}
    assert missing == {s for s, h in headers.items() if h is None}
