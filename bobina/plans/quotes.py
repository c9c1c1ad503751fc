"""Quote analyses over a folder holding the ``quote_cells`` table (cells of every price-quote
workbook). Each function takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bobina.functions.numbers import parse_amounts
from bobina.operators import quote_reports as reports
from bobina.operators import quotes as ops
from bobina.sources.tables import read_table


def raw_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Raw workbook cells, conformed to the declared layout."""
    return read_table(spark, folder, "quote_cells")


def workbooks(spark: SparkSession, folder: str) -> ops.QuoteWorkbooks:
    """The quote pipeline over the folder's cells."""
    return ops.QuoteWorkbooks(raw_cells(spark, folder))


def deduped_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned, deduplicated offers of every workbook."""
    return workbooks(spark, folder).deduped()


def detect_header_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Header row and score of each workbook's quote sheet."""
    return workbooks(spark, folder).headers


def promote_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Every quote-sheet cell below the header, named by its column header."""
    return workbooks(spark, folder).promoted()


def conform_quote_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Binding of each workbook's headers to the canonical quote fields."""
    return workbooks(spark, folder).bindings


def extract_assumptions(spark: SparkSession, folder: str) -> DataFrame:
    """The five cost assumptions of each workbook."""
    return ops.extract_assumptions(raw_cells(spark, folder))


def parse_quote_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed amount of every numeric field cell of every offer row."""
    numeric = ops.filled_rows(workbooks(spark, folder).below).filter(F.col("field").isin(*ops.NUMERIC_FIELDS))
    parsed = parse_amounts(numeric, {"_text": "value"}, repair_dots=True)
    return parsed.select(
        "source", "row_idx", "field",
        F.when(F.col("kind") == "number", F.col("value").try_cast("double"))
        .when(F.col("kind") == "text", F.col("_text")).alias("amount"),
    )


def derive_quote_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Cost fields of every data row, derived where the workbook lacks them."""
    return workbooks(spark, folder).offers.select("source", "row_idx", "tco_kg", "pv_kg", "tco_m2", "pv_m2")


def clean_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Typed offer rows that have paper type, supplier and a price."""
    return workbooks(spark, folder).clean().select(*ops.OFFER_COLUMNS)


def dedupe_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Newest row of each distinct offer per workbook."""
    return deduped_offers(spark, folder).select(*ops.OFFER_COLUMNS)


def quote_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated offers ranked cheapest first per workbook."""
    return reports.quote_comparison(deduped_offers(spark, folder))


def ranked_quotes_export(spark: SparkSession, folder: str) -> DataFrame:
    """The ranked offers as Brazilian export text."""
    return reports.ranked_quotes_export(quote_comparison(spark, folder))


def quote_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per workbook: offer rows in, rows kept, removed and reduction in percent."""
    wb = workbooks(spark, folder)
    return reports.quote_audit(wb.headers, wb.offers)


def supplier_mean_tco(spark: SparkSession, folder: str) -> DataFrame:
    """Mean TCO per kg of each supplier per workbook, cheapest first."""
    return reports.supplier_mean_tco(deduped_offers(spark, folder))


def quote_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per workbook: best present values, best supplier, paper types, latest date, offers."""
    return reports.quote_summary(deduped_offers(spark, folder))


def best_offer_per_paper(spark: SparkSession, folder: str) -> DataFrame:
    """Per workbook, paper type and grammage: the cheapest offer per m²."""
    return reports.best_offer_per_paper(deduped_offers(spark, folder))


def filter_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated offers of the standard selection (offset or couché brilho, 90 or 115 g/m²)."""
    return reports.filter_quotes(deduped_offers(spark, folder)).select(
        "source", "row_idx", "paper_type", "gsm", "supplier")


def quote_facets(spark: SparkSession, folder: str) -> DataFrame:
    """Selectable values per quote facet, cascading from the paper-type selection."""
    return reports.quote_facets(deduped_offers(spark, folder))


def workbooks_without_header(spark: SparkSession, folder: str) -> DataFrame:
    """Quote workbooks whose header row is not found, with their best header score."""
    return workbooks(spark, folder).headers.filter(F.col("header_row").isNull()).select("source", "score")
