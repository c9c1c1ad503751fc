"""Paper price index and volume forecast: worked examples on made-up receipts, and a plain version on the sample."""

import datetime as dt
import os
import statistics
from collections import defaultdict

import pytest

from bobina.functions.text import normalize_key
from bobina.operators import paper_market
from bobina.plans import receipts

SCHEMA = "material_group string, mat_description string, month_date date, quantity_kg double, value_eur double, eur_per_kg double"


def received(spark, rows):
    """Cleaned receipts from (group, material, month, kilograms, EUR per kg)."""
    return spark.createDataFrame([(g, m, month, kg, kg * price, price) for g, m, month, kg, price in rows], SCHEMA)


def test_index_ignores_what_was_bought(spark):
    old, new = dt.date(2024, 3, 1), dt.date(2025, 3, 1)
    rows = [("K", "Cartão A", old, 10.0, 1.0), ("K", "CARTAO  a", old, 30.0, 3.0), ("K", "B", old, 100.0, 5.0),
            ("K", "cartao a", new, 90.0, 2.0), ("K", "B", new, 10.0, 5.0), ("K", "NEW", new, 7.0, 50.0), (None, None, new, 1.0, 1.0)]
    got = {(r.material_group, r.month_date): r[2:] for r in paper_market.price_inflation(received(spark, rows)).collect()}
    paid = ((180 + 50 + 350) / 107) / ((10 + 90 + 500) / 140)
    assert got == {("K", old): (2, 0, None, None), ("K", new): (3, 2, 0.0, pytest.approx((paid - 1) * 100)), ("N/A", new): (1, 0, None, None)}


def test_index_equals_a_plain_version(spark, data_root):
    clean = receipts.clean(spark, os.path.join(data_root, "sf0.001"))
    prices, kg, eur = defaultdict(list), defaultdict(float), defaultdict(float)
    for r in clean.withColumn("material", normalize_key(clean["mat_description"])).collect():
        key = (r.material_group or "N/A", r.month_date, r.material)
        prices[key].append(r.eur_per_kg)
        kg[key] += r.quantity_kg
        eur[key] += r.value_eur
    want = {}
    for g, month in {k[:2] for k in prices}:
        before = month.replace(year=month.year - 1)
        now, old = ([k for k in prices if k[:2] == (g, m)] for m in (month, before))
        both = [k for k in now if (g, before, k[2]) in prices]
        price = lambda m: sum(statistics.median(prices[g, m, k[2]]) * kg[k] for k in both)
        paid = lambda keys: sum(eur[k] for k in keys) / sum(kg[k] for k in keys)
        want[g, month] = (len(now), len(both), pytest.approx((price(month) / price(before) - 1) * 100, abs=1e-6) if both else None,
                          pytest.approx((paid(now) / paid(old) - 1) * 100, abs=1e-6) if old else None)
    got = {(r.material_group, r.month_date): r[2:] for r in paper_market.price_inflation(clean).collect()}
    assert got == want and any(v[1] for v in want.values())


def test_forecast(spark):
    month = lambda k: dt.date(2023 + k // 12, k % 12 + 1, 1)
    rows = [("A", month(k), 12.0) for k in range(18)] + [("A", month(20), 120.0), (None, month(23), 24.0), ("OLD", month(0), 5.0)]
    got = paper_market.volume_forecast(spark.createDataFrame(rows, "material_group string, month_date date, quantity_kg double").na.fill("N/A"))
    by_group = defaultdict(dict)
    for r in got.collect():
        by_group[r.material_group][r.month_date] = (r.is_test, r.forecast_kg, r.actual_kg)
    test, ahead = [month(k) for k in range(18, 24)], [month(k) for k in range(24, 30)]
    assert by_group["A"] == {**{m: (True, 12.0, 120.0 if m == month(20) else 0.0) for m in test}, **{m: (False, (6 * 12 + 120) / 12, None) for m in ahead}}
    assert by_group["N/A"] == {**{m: (True, 0.0, 24.0 if m == month(23) else 0.0) for m in test}, **{m: (False, 2.0, None) for m in ahead}}
    assert by_group["OLD"] == {**{m: (True, 0.0, 0.0) for m in test}, **{m: (False, 0.0, None) for m in ahead}}


def test_no_receipts(spark):
    assert paper_market.price_inflation(received(spark, [])).count() == 0
    assert paper_market.volume_forecast(paper_market.group_volumes(received(spark, []))).count() == 0
