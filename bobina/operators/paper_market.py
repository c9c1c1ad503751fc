"""Paper prices and volumes per material group: yearly price change and volume forecast.

A price index must not move because other papers were bought, so :func:`price_inflation` compares only
materials received in both years, weighted by what was received this year. A material's price is the
median of its receipts; medians come from running counts over slices, so a material with very many
receipts is spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bobina.functions.text import normalize_key
from bobina.operators.ranking import exact_sum, ranked

NO_GROUP = "N/A"
SPAN = 6  # months that are forecast, and months that the forecast is tested on
YEAR = 12
MATERIAL_MONTH = ("material_group", "material", "month_date")


def material_group() -> Column:
    return F.coalesce("material_group", F.lit(NO_GROUP)).alias("material_group")


def material_prices(clean: DataFrame) -> DataFrame:
    """Per material group, material and month: median price, kilograms and value of the cleaned receipts."""
    prices = clean.select(
        material_group(), normalize_key(F.col("mat_description")).alias("material"), "month_date", "eur_per_kg", "quantity_kg", "value_eur",
    ).groupBy(*MATERIAL_MONTH, "eur_per_kg").agg(
        F.count("*").alias("receipts"), exact_sum(F.col("quantity_kg")).alias("kg"), exact_sum(F.col("value_eur")).alias("eur"))
    placed = ranked(prices, [F.col("eur_per_kg")], MATERIAL_MONTH, running={"upto": F.col("receipts")})
    # The middle one or two of n receipts have the places (n + 1) div 2 to n div 2 + 1.
    middle = F.when(F.expr("upto >= (upto_total + 1) div 2 and upto - receipts <= upto_total div 2"), F.col("eur_per_kg"))
    return placed.groupBy(*MATERIAL_MONTH).agg(
        ((F.min(middle) + F.max(middle)) / 2).alias("price"), exact_sum(F.col("kg")).alias("kg"), exact_sum(F.col("eur")).alias("eur"))


def price_inflation(clean: DataFrame) -> DataFrame:
    """Change of paper prices within a year, in percent, per material group and month with receipts.

    ``price_change_pct`` compares the ``matched`` materials, those also received in the same month of the
    year before; ``paid_change_pct`` compares what a kilogram cost on average, whatever was bought. Both
    are NULL without anything to compare. A missing group is 'N/A'; receipts without a material text are
    one material.
    """
    # Each month's figures also stand in the month a year later, as those of the year before.
    figures = ("price", "kg", "eur")
    months = F.array(F.struct("month_date", *figures, *[F.lit(None).cast("double").alias(f"old_{c}") for c in figures]),
                     F.struct(F.add_months("month_date", YEAR).alias("month_date"), *[F.lit(None).cast("double").alias(c) for c in figures],
                              *[F.col(c).alias(f"old_{c}") for c in figures]))
    both = material_prices(clean).select("material_group", "material", F.inline(months)).groupBy(*MATERIAL_MONTH).agg(
        *[F.max(c).alias(c) for name in figures for c in (name, f"old_{name}")])
    matched = F.col("price").isNotNull() & F.col("old_price").isNotNull()
    total = lambda value: exact_sum(F.when(matched, value))
    percent = lambda now, before: (F.try_divide(now, before) - 1) * 100
    paid = F.try_divide(exact_sum(F.col("eur")), exact_sum(F.col("kg")))
    paid_before = F.try_divide(exact_sum(F.col("old_eur")), exact_sum(F.col("old_kg")))
    return both.groupBy("material_group", "month_date").agg(
        F.count("price").alias("materials"), F.count_if(matched).alias("matched"),
        percent(total(F.col("price") * F.col("kg")), total(F.col("old_price") * F.col("kg"))).alias("price_change_pct"),
        percent(paid, paid_before).alias("paid_change_pct"),
    ).where("materials > 0")


def group_volumes(clean: DataFrame) -> DataFrame:
    """Kilograms per material group and month with receipts."""
    return clean.groupBy(material_group(), "month_date").agg(exact_sum(F.col("quantity_kg")).alias("quantity_kg"))


def volume_forecast(volumes: DataFrame) -> DataFrame:
    """Kilograms expected per material group in the six months after the latest one, and a test of the
    same forecast on the last six.

    A month's forecast is the mean month of the year before its span; months without receipts count 0.
    ``volumes`` (:func:`group_volumes`) is read twice, so pass a written table.
    """
    latest = volumes.agg(F.max("month_date")).scalar()
    aged = volumes.withColumn("latest", latest).withColumn("age", F.months_between("latest", "month_date").cast("int"))
    received = lambda ages: F.coalesce(exact_sum(F.when(ages, F.col("quantity_kg"))), F.lit(0.0))
    expected = lambda start: received(F.col("age").between(start, start + YEAR - 1)) / YEAR
    groups = aged.groupBy("material_group", "latest").agg(
        expected(0).alias("next"), expected(SPAN).alias("test"), *[received(F.col("age") == k).alias(f"age_{k}") for k in range(SPAN)])
    row = lambda months, is_test, forecast, actual: F.struct(
        F.add_months("latest", months).alias("month_date"), F.lit(is_test).alias("is_test"),
        F.col(forecast).alias("forecast_kg"), actual.cast("double").alias("actual_kg"))
    rows = [row(-k, True, "test", F.col(f"age_{k}")) for k in range(SPAN)] + [row(k + 1, False, "next", F.lit(None)) for k in range(SPAN)]
    return groups.select("material_group", F.inline(F.array(*rows)))
