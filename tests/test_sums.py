"""Sums and ABC classes over values that no decimal column holds."""

import pytest
from pyspark.sql import functions as F

from bobina.operators.ranking import abc_classes, exact_sum


@pytest.mark.parametrize("values, total", [
    ([1e33, 5.0], 1e33),
    ([6e31, 6e31], 1.2e32),
    ([2e30, 1e30], 3e30),
    ([4e-7, 1e-7, None], 5e-7),
    ([0.1, 0.2, 0.3], 0.6),
    ([float("nan"), 2.5], 2.5),
    ([None], None),
    ([], None),
])
def test_no_value_vanishes_from_a_sum(spark, values, total):
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    got = rows.agg(exact_sum(F.col("v"))).first()[0]
    assert got == (total if total is None else pytest.approx(total, rel=1e-12))


@pytest.mark.parametrize("spends, classes", [
    ([1e33, 5.0], "CC"),
    ([6e31, 2e31, 1.5e31, 5e30], "AABC"),
    ([7e-7, 2e-7, 1e-7], "ABC"),  # off the limits: digits below 1e-6 are summed as doubles
    ([80.0, 15.0, 5.0], "ABC"),
])
def test_classes_of_huge_and_tiny_spends(spark, spends, classes):
    totals = spark.createDataFrame(list(enumerate(spends)), "key int, spend_exact double")
    rows = sorted(abc_classes(totals, [F.col("key")]).collect(), key=lambda r: r["rank"])
    assert [r.key for r in rows] == list(range(len(spends)))
    assert "".join(r.abc for r in rows) == classes
    assert rows[0].share == pytest.approx(spends[0] / sum(spends))
