"""Paper receipt books: cleaning, volume and weighted cost, period slices and supplier rankings.

A receipt is kept when it has a supplier, a month, and positive kilograms and value. Period slices
(latest month, year to date) are anchored on the data, not the clock: the anchor is one aggregated
row, broadcast into a semi-join, so the slice never collects anything to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bobina.functions.dates import parse_months
from bobina.functions.formats import MONTH_LABELS, br_number
from bobina.functions.labels import supplier_code, supplier_name
from bobina.functions.numbers import parse_amounts
from bobina.functions.text import strip_ws
from bobina.operators.ranking import exact_sum, ranked
from bobina.operators.staging import fence
from bobina.sources.tables import RECEIPTS_REQUIRED, RECEIPTS_SCHEMA, conform

CLEAN_COLUMNS = (
    "receipt_id", "supplier_code", "supplier", "mat_description", "material_group", "quantity_kg",
    "value_eur", "eur_per_kg", "month_date", "year", "month",
)


def parse_receipt_amounts(receipts: DataFrame) -> DataFrame:
    """Kilograms and value of each receipt, parsed from Brazilian or US text (no dot repair)."""
    receipts = conform(receipts, RECEIPTS_SCHEMA).select("receipt_id", "quantity_kg", "value_eur")
    return parse_amounts(receipts, {"quantity_kg": "quantity_kg", "value_eur": "value_eur"}, repair_dots=False)


def parse_receipt_months(receipts: DataFrame) -> DataFrame:
    """First day of each receipt's month, with year and month numbers."""
    receipts = conform(receipts, RECEIPTS_SCHEMA)
    parsed = parse_months(receipts.select("receipt_id", "month_year"), "month_date", "month_year")
    return parsed.select(
        "receipt_id", "month_date",
        F.year("month_date").alias("year"), F.month("month_date").alias("month"),
    )


def split_supplier_labels(receipts: DataFrame) -> DataFrame:
    """Supplier code and name of each receipt's label."""
    receipts = conform(receipts, RECEIPTS_SCHEMA)
    return receipts.select(
        "receipt_id",
        supplier_code(F.col("supplier_name")).alias("supplier_code"),
        supplier_name(F.col("supplier_name")).alias("supplier"),
    )


def clean_receipts(receipts: DataFrame) -> DataFrame:
    """Typed receipts with a supplier, a month, and positive kilograms and value, plus EUR per kg.

    Raises :class:`~bobina.sources.tables.MissingColumnsError` when a sheet column is absent.
    """
    return keep_receipts(conform(receipts, RECEIPTS_SCHEMA, RECEIPTS_REQUIRED), ("receipt_id",))


def keep_receipts(receipts: DataFrame, key: tuple[str, ...], given: Mapping[str, str] | None = None) -> DataFrame:
    """Type raw receipt rows and keep the valid ones (see :func:`clean_receipts`), led by the ``key``
    columns. ``given`` names columns with amounts that are numbers already; they go before the text."""
    given = dict(given or {})
    typed = receipts.select(
        *key,
        supplier_code(F.col("supplier_name")).alias("supplier_code"),
        supplier_name(F.col("supplier_name")).alias("supplier"),
        strip_ws(F.col("mat_description")).alias("mat_description"),
        strip_ws(F.col("material_group")).alias("material_group"),
        "quantity_kg", "value_eur", "month_year", *given.values(),
    )
    amounts = parse_amounts(typed, {"quantity_kg": "quantity_kg", "value_eur": "value_eur"}, repair_dots=False)
    amounts = amounts.withColumns({c: F.coalesce(F.col(number), F.col(c)) for c, number in given.items()})
    dated = fence(parse_months(amounts, "month_date", "month_year"))
    kept = dated.filter(
        F.col("supplier").isNotNull() & (F.col("supplier") != "")
        & F.col("month_date").isNotNull()
        & (F.col("quantity_kg") > 0) & (F.col("value_eur") > 0)
    )
    return kept.select(
        *key, "supplier_code", "supplier", "mat_description", "material_group",
        "quantity_kg", "value_eur", (F.col("value_eur") / F.col("quantity_kg")).alias("eur_per_kg"),
        "month_date", F.year("month_date").alias("year"), F.month("month_date").alias("month"),
    )


def receipt_summary(clean: DataFrame) -> DataFrame:
    """One row: tons, EUR, weighted EUR per kg, distinct suppliers and materials, latest month."""
    kg = F.coalesce(exact_sum(F.col("quantity_kg")), F.lit(0))
    eur = F.coalesce(exact_sum(F.col("value_eur")), F.lit(0))
    return clean.agg(
        (kg.cast("double") / 1000).alias("quantity_ton"),
        eur.cast("double").alias("value_eur"),
        F.when(kg != 0, eur.cast("double") / kg.cast("double")).alias("eur_per_kg"),
        F.count_distinct("supplier").alias("suppliers"),
        F.count_distinct("mat_description").alias("materials"),
        F.max("month_date").alias("latest_month"),
    )


def monthly_volume(clean: DataFrame) -> DataFrame:
    """Per calendar month present: kilograms, tons, EUR and weighted EUR per kg."""
    kg = exact_sum(F.col("quantity_kg"))
    eur = exact_sum(F.col("value_eur"))
    return clean.groupBy("year", "month").agg(
        kg.cast("double").alias("quantity_kg"),
        (kg.cast("double") / 1000).alias("quantity_ton"),
        eur.cast("double").alias("value_eur"),
        F.when(kg != 0, eur.cast("double") / kg.cast("double")).alias("eur_per_kg"),
    )


def monthly_volume_grid(clean: DataFrame) -> DataFrame:
    """Twelve months for every year present; missing months have 0 tons and NULL cost per kg.

    Each year's totals, twelve at most, are gathered in a map by month, so receipts are read once.
    """
    totals = F.struct("month", F.struct("quantity_ton", "eur_per_kg"))
    years = monthly_volume(clean).groupBy("year").agg(F.map_from_entries(F.collect_list(totals)).alias("totals"))
    labels = F.array(*[F.lit(m) for m in MONTH_LABELS])
    grid = years.select("year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"), "totals")
    month = F.try_element_at("totals", F.col("month"))
    return grid.select(
        "year", "month", F.element_at(labels, F.col("month")).alias("label"),
        F.coalesce(month["quantity_ton"], F.lit(0.0)).alias("quantity_ton"), month["eur_per_kg"].alias("eur_per_kg"),
    )


def _anchor(clean: DataFrame) -> DataFrame:
    """One row: the greatest month present."""
    return clean.agg(F.max("month_date").alias("_anchor")).filter(F.col("_anchor").isNotNull())


SLICE_COLUMNS = ("receipt_id", "month_date", "supplier", "mat_description", "quantity_kg", "value_eur")


def receipts_latest_month(clean: DataFrame) -> DataFrame:
    """Receipts of the most recent month present in the data."""
    anchor = F.broadcast(_anchor(clean))
    return clean.join(anchor, on=clean["month_date"] == anchor["_anchor"], how="left_semi").select(*SLICE_COLUMNS)


def receipts_year_to_date(clean: DataFrame) -> DataFrame:
    """Receipts of the latest month's year, up to and including that month."""
    anchor = F.broadcast(_anchor(clean))
    cond = (F.year(clean["month_date"]) == F.year(anchor["_anchor"])) & (clean["month_date"] <= anchor["_anchor"])
    return clean.join(anchor, on=cond, how="left_semi").select(*SLICE_COLUMNS)


def supplier_ranking(slice_: DataFrame) -> DataFrame:
    """Suppliers of a slice by kilograms: value, weighted price, share of kilograms (0-100), rank."""
    per_supplier = slice_.groupBy("supplier").agg(
        exact_sum(F.col("quantity_kg")).alias("kg_exact"),
        exact_sum(F.col("value_eur")).alias("value_eur"),
    )
    r = ranked(per_supplier, order=[F.col("kg_exact").desc(), F.col("supplier").asc()],
               running={"kg_running": F.col("kg_exact")})
    kg = F.col("kg_exact").cast("double")
    total = F.col("kg_running_total").cast("double")
    return r.select(
        "supplier", kg.alias("quantity_kg"), "value_eur",
        F.when(kg != 0, F.col("value_eur") / kg).alias("price_avg"),
        F.when(total != 0, kg / total * 100).otherwise(F.lit(0.0)).alias("share_pct"),
        F.col("rank").cast("int").alias("rank"),
    )


def format_supplier_ranking(ranking: DataFrame) -> DataFrame:
    """A supplier ranking as Brazilian report text."""
    return ranking.select(
        "supplier",
        br_number(F.col("quantity_kg"), 0).alias("quantity_kg_text"),
        br_number(F.col("value_eur"), 0).alias("value_eur_text"),
        br_number(F.col("price_avg"), 2).alias("price_avg_text"),
        br_number(F.col("share_pct"), 1).alias("share_text"),
    )


DETAIL_COLUMNS = (
    "receipt_id", "year", "month", "supplier", "mat_description", "quantity_kg", "value_eur",
    "eur_per_kg", "material_group",
)


def receipt_detail(clean: DataFrame) -> DataFrame:
    """Cleaned receipts in report order (year, month, supplier, material, receipt; missing
    material texts last) with rank."""
    r = ranked(clean.select(*DETAIL_COLUMNS), order=[
        F.col("year").asc(), F.col("month").asc(), F.col("supplier").asc_nulls_last(),
        F.col("mat_description").asc_nulls_last(), F.col("receipt_id").asc(),
    ])
    return r.select(*DETAIL_COLUMNS, "rank")
