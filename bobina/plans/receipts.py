"""Receipt analyses over a folder holding the ``receipts`` table. Each function takes
``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bobina.functions.formats import month_label
from bobina.operators import paper_market
from bobina.operators import receipts as ops
from bobina.operators.facets import facet_values, filter_facets
from bobina.sources.tables import read_table

RECEIPT_FACETS = ("year", "material_group", "supplier", "month")
# Selections of the standard filtered view: first quarter of 2025, kraft and board papers.
STANDARD_RECEIPT_SELECTION = {
    "year": [2025],
    "material_group": ["KRAFT", "CARTAO"],
    "supplier": [],
    "month": [1, 2, 3],
}


def raw_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw receipt-book rows, conformed to the declared layout."""
    return read_table(spark, folder, "receipts")


def clean(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned receipts of all books in the folder."""
    return ops.clean_receipts(raw_receipts(spark, folder))


def parse_receipt_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Kilograms and value of each receipt parsed from number text."""
    return ops.parse_receipt_amounts(raw_receipts(spark, folder))


def parse_receipt_months(spark: SparkSession, folder: str) -> DataFrame:
    """Month of each receipt as its first day, with year and month."""
    return ops.parse_receipt_months(raw_receipts(spark, folder))


def split_supplier_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier code and name of each receipt's label."""
    return ops.split_supplier_labels(raw_receipts(spark, folder))


def clean_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned receipts: with supplier, month, and positive kilograms and value."""
    return clean(spark, folder).select(*ops.CLEAN_COLUMNS)


def filter_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned receipts of the standard selection (Q1 2025, kraft and board)."""
    return filter_facets(clean(spark, folder), STANDARD_RECEIPT_SELECTION).select(
        "receipt_id", "year", "month", "material_group", "supplier")


def receipt_facets(spark: SparkSession, folder: str) -> DataFrame:
    """Selectable values of each receipt facet, with month names."""
    values = facet_values(clean(spark, folder), RECEIPT_FACETS, numeric=("year", "month"))
    return values.select(
        "facet", "value",
        F.when(F.col("facet") == "month", month_label(F.col("value").cast("int")))
        .otherwise(F.col("value")).alias("label"),
        "position",
    )


def receipt_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row of headline receipt figures."""
    return ops.receipt_summary(clean(spark, folder))


def monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Kilograms, tons, value and weighted cost per kg per month."""
    return ops.monthly_volume(clean(spark, folder))


def monthly_volume_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve months for every receipt year, for the year-over-year chart."""
    return ops.monthly_volume_grid(clean(spark, folder))


def receipts_latest_month(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts of the latest month present in the data."""
    return ops.receipts_latest_month(clean(spark, folder))


def receipts_year_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts of the latest month's year up to that month."""
    return ops.receipts_year_to_date(clean(spark, folder))


def supplier_ranking_latest_month(spark: SparkSession, folder: str) -> DataFrame:
    """Suppliers of the latest month ranked by kilograms."""
    return ops.supplier_ranking(ops.receipts_latest_month(clean(spark, folder)))


def supplier_ranking_ytd(spark: SparkSession, folder: str) -> DataFrame:
    """Suppliers of the year to date ranked by kilograms."""
    return ops.supplier_ranking(ops.receipts_year_to_date(clean(spark, folder)))


def format_supplier_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The latest-month ranking as Brazilian report text."""
    return ops.format_supplier_ranking(supplier_ranking_latest_month(spark, folder))


def receipt_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned receipts in report order with their rank."""
    return ops.receipt_detail(clean(spark, folder))


def paper_price_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly change of paper prices per material group and month."""
    return paper_market.price_inflation(clean(spark, folder))
