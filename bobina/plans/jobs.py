"""End-to-end jobs: read the source sheets of a folder, write the cleaned tables and reports, and
export the buyer-facing files.

Each job writes into its own folder (by default a new run folder under the session's checkpoint
root, ``spark.checkpoint.dir``, which on a cluster is shared storage) and returns its main table
read back from what it wrote, so later steps start from files, not from the whole lineage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bobina.operators import extract_quality as quality_ops
from bobina.operators import order_reports, paid_prices, paper_market, quote_reports, receipts as receipt_ops, sheets, suppliers
from bobina.operators import spend_bridge as bridge_ops
from bobina.operators import quotes as quote_ops
from bobina.operators.orders import PREPARED_COLUMNS
from bobina.plans import orders as order_plans
from bobina.plans import quotes as quote_plans
from bobina.plans import receipts as receipt_plans
from bobina.session import run_folder
from bobina.sources.exports import export_csv, write_table
from bobina.sources.tables import RECEIPTS_REQUIRED, RECEIPTS_SCHEMA, conform, read_table, spread, table_path
from bobina.sources.workbooks import decode_files


def _out(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir or run_folder(spark, name)


def run_order_lines_prepared(spark: SparkSession, folder: str, out_dir: str | None = None) -> dict[str, str]:
    """Prepare the order-line fact and write it partitioned by order year, with the headline
    figures and the follow-up list export. Returns the written paths."""
    out = _out(spark, "orders", out_dir)
    prepared = order_plans.prepared_lines(spark, folder)
    paths = {"prepared": write_table(prepared, os.path.join(out, "order_lines_prepared"), ("order_year",))}
    fact = read_prepared(spark, paths["prepared"])
    paths["spend_summary"] = write_table(order_reports.spend_summary(fact), os.path.join(out, "spend_summary"))
    follow = order_reports.follow_up_list(fact).orderBy("rank")
    paths["follow_up_list"] = export_csv(follow, os.path.join(out, "follow_up_list_csv"))
    return paths


def read_prepared(spark: SparkSession, path: str) -> DataFrame:
    """The written prepared fact, columns in their usual order (year partitions pruned by filters)."""
    df = spark.read.parquet(path)
    return df.select(*PREPARED_COLUMNS).withColumn("order_year", F.col("order_year").cast("int"))


def order_lines_prepared(spark: SparkSession, folder: str) -> DataFrame:
    """Run the order job and return the prepared fact as written."""
    paths = run_order_lines_prepared(spark, folder)
    return read_prepared(spark, paths["prepared"])


def run_paper_receipts_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> dict[str, str]:
    """Clean all receipt books and write the cleaned table, the summary, the twelve-month grid and
    both supplier rankings, plus the receipt detail export (raw numbers).

    Fails with :class:`~bobina.sources.tables.MissingColumnsError` when a sheet column is missing.
    """
    out = _out(spark, "receipts", out_dir)
    raw = conform(spark.read.parquet(table_path(folder, "receipts")), RECEIPTS_SCHEMA, RECEIPTS_REQUIRED)
    paths = {"clean": write_table(receipt_ops.clean_receipts(raw), os.path.join(out, "clean_receipts"))}
    clean = spark.read.parquet(paths["clean"])
    paths["summary"] = write_table(receipt_ops.receipt_summary(clean), os.path.join(out, "receipt_summary"))
    paths["grid"] = write_table(receipt_ops.monthly_volume_grid(clean), os.path.join(out, "monthly_volume_grid"))
    paths["latest_month"] = write_table(
        receipt_ops.supplier_ranking(receipt_ops.receipts_latest_month(clean)), os.path.join(out, "ranking_latest_month"))
    paths["ytd"] = write_table(
        receipt_ops.supplier_ranking(receipt_ops.receipts_year_to_date(clean)), os.path.join(out, "ranking_ytd"))
    paths["detail"] = write_table(receipt_ops.receipt_detail(clean), os.path.join(out, "receipt_detail"))
    detail = spark.read.parquet(paths["detail"])
    paths["detail_csv"] = export_csv(detail.orderBy("rank"), os.path.join(out, "receipt_detail_csv"))
    return paths


def paper_receipts_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the receipts job and return the receipt detail in report order, as written."""
    paths = run_paper_receipts_report(spark, folder)
    return spark.read.parquet(paths["detail"]).select(*receipt_ops.DETAIL_COLUMNS, "rank")


def run_quote_comparison(spark: SparkSession, folder: str, out_dir: str | None = None) -> dict[str, str]:
    """Analyse every quote workbook: write their layouts (header rows and columns, found once and
    reused), the deduplicated quotes, the per-workbook audit, the assumptions, the list of workbooks without a
    header row, the ranked comparison and its Brazilian-formatted export."""
    out = _out(spark, "quotes", out_dir)
    cells = spark.read.parquet(table_path(folder, "quote_cells"))
    paths = {"headers": write_table(quote_ops.workbook_layouts(cells), os.path.join(out, "header_rows"))}
    wb = quote_ops.QuoteWorkbooks(cells, layouts=spark.read.parquet(paths["headers"]))
    paths["deduped"] = write_table(wb.deduped().select(*quote_ops.OFFER_COLUMNS), os.path.join(out, "quotes"))
    deduped = spark.read.parquet(paths["deduped"])
    paths["missing_headers"] = write_table(
        wb.headers.filter(F.col("header_row").isNull()), os.path.join(out, "workbooks_without_header"))
    paths["audit"] = write_table(quote_reports.quote_audit(wb.headers, wb.offers), os.path.join(out, "quote_audit"))
    paths["assumptions"] = write_table(quote_ops.extract_assumptions(cells), os.path.join(out, "assumptions"))
    paths["comparison"] = write_table(quote_reports.quote_comparison(deduped), os.path.join(out, "quote_comparison"))
    ranked = spark.read.parquet(paths["comparison"])
    paths["export"] = export_csv(
        quote_reports.ranked_quotes_export(ranked).orderBy("source", "rank"), os.path.join(out, "ranked_quotes_csv"))
    return paths


def quote_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Run the quote job and return the ranked comparison, as written."""
    paths = run_quote_comparison(spark, folder)
    return spark.read.parquet(paths["comparison"]).select(*quote_reports.COMPARISON_COLUMNS, "rank")


def run_orders_from_workbooks(spark: SparkSession, folder: str, out_dir: str | None = None) -> dict[str, str]:
    """Turn the order workbooks among the sheet cells into prepared order lines, written by order
    year, and list the sheets and columns that each workbook lacks."""
    out = _out(spark, "order-workbooks", out_dir)
    cells = read_table(spark, folder, "sheet_cells")
    paths = {"layouts": write_table(sheets.sheet_layouts(cells, sheets.ORDER_SHEETS), os.path.join(out, "layouts"))}
    layouts = spark.read.parquet(paths["layouts"])
    paths["missing"] = write_table(sheets.missing_columns(layouts, sheets.ORDER_SHEETS), os.path.join(out, "missing_columns"))
    lines = sheets.order_lines_from_sheets(cells, layouts)
    paths["prepared"] = write_table(lines, os.path.join(out, "order_lines_prepared"), ("order_year",))
    return paths


def orders_from_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Run the order workbook job and return the prepared lines, as written."""
    written = spark.read.parquet(run_orders_from_workbooks(spark, folder)["prepared"])
    return written.withColumn("order_year", F.col("order_year").cast("int")).select(*sheets.SHEET_LINE_COLUMNS)


def run_receipts_from_workbooks(spark: SparkSession, folder: str, out_dir: str | None = None) -> dict[str, str]:
    """Turn the receipt workbooks among the sheet cells into cleaned receipts; workbooks that lack a
    required column are rejected and listed with the columns they lack."""
    out = _out(spark, "receipt-workbooks", out_dir)
    cells = read_table(spark, folder, "sheet_cells")
    paths = {"layouts": write_table(sheets.sheet_layouts(cells, sheets.RECEIPT_SHEETS), os.path.join(out, "layouts"))}
    layouts = spark.read.parquet(paths["layouts"])
    paths["rejected"] = write_table(sheets.missing_columns(layouts, sheets.RECEIPT_SHEETS), os.path.join(out, "rejected_workbooks"))
    paths["clean"] = write_table(sheets.receipts_from_sheets(cells, layouts), os.path.join(out, "clean_receipts"))
    return paths


def receipts_from_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Run the receipt workbook job and return the cleaned receipts, as written."""
    return spark.read.parquet(run_receipts_from_workbooks(spark, folder)["clean"])


def run_spend_bridge(spark: SparkSession, folder: str, out_dir: str | None = None) -> dict[str, str]:
    """Explain each part's change in spend between years, and write each year's totals of the effects."""
    out = _out(spark, "spend-bridge", out_dir)
    lines = order_plans.prepared_lines(spark, folder, ("part_no", "order_year", "spend", "order_qty"))
    paths = {"part_years": write_table(bridge_ops.part_years(lines), os.path.join(out, "part_years"))}
    paths["bridge"] = write_table(bridge_ops.spend_bridge(spark.read.parquet(paths["part_years"])), os.path.join(out, "spend_bridge"))
    paths["years"] = write_table(bridge_ops.year_effects(spark.read.parquet(paths["bridge"])), os.path.join(out, "year_effects"))
    return paths


def spend_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Run the spend bridge and return it per part and year, effects rounded to cents."""
    bridge = spark.read.parquet(run_spend_bridge(spark, folder)["bridge"])
    return bridge.withColumns({c: F.round(c, 2) for c in bridge_ops.EFFECTS})


def run_extract_quality(spark: SparkSession, folder: str, out_dir: str | None = None) -> dict[str, str]:
    """Set aside every unreadable cell of the order extracts and receipt books, and write their profile."""
    out = _out(spark, "extract-quality", out_dir)
    lines, receipts = order_plans.po_lines(spark, folder), receipt_plans.raw_receipts(spark, folder)
    paths = {"quarantine": write_table(quality_ops.unreadable_cells(lines, receipts), os.path.join(out, "quarantine"))}
    profile = quality_ops.extract_quality(lines, receipts, spark.read.parquet(paths["quarantine"]))
    paths["profile"] = write_table(profile, os.path.join(out, "extract_quality"))
    return paths


def extract_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Run the quality job and return missing and unreadable cells per file and column."""
    return spark.read.parquet(run_extract_quality(spark, folder)["profile"])


def quoted_vs_paid(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned receipt against the supplier's latest matching quote."""
    timeline = paid_prices.quote_timeline(
        quote_plans.deduped_offers(spark, folder), quote_plans.extract_assumptions(spark, folder))
    return paid_prices.quoted_vs_paid(receipt_plans.clean(spark, folder), timeline)


def run_paper_volume_forecast(spark: SparkSession, folder: str, out_dir: str | None = None) -> dict[str, str]:
    """Write the kilograms received per material group and month, and their forecast with its test."""
    out = _out(spark, "volume-forecast", out_dir)
    paths = {"volumes": write_table(paper_market.group_volumes(receipt_plans.clean(spark, folder)), os.path.join(out, "group_volumes"))}
    forecast = paper_market.volume_forecast(spark.read.parquet(paths["volumes"]))
    paths["forecast"] = write_table(forecast, os.path.join(out, "volume_forecast"))
    return paths


def paper_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Run the forecast of paper volumes and return it per material group and month."""
    return spark.read.parquet(run_paper_volume_forecast(spark, folder)["forecast"])


def run_supplier_master(spark: SparkSession, folder: str, out_dir: str | None = None) -> dict[str, str]:
    """Link the supplier names and codes of orders, receipts and quotes; write every label's figures, the
    map from names and codes to suppliers, and the supplier list."""
    out = _out(spark, "suppliers", out_dir)
    labels = suppliers.supplier_labels(
        order_plans.po_lines(spark, folder), receipt_plans.raw_receipts(spark, folder), quote_plans.workbooks(spark, folder).clean())
    paths = {"labels": write_table(labels, os.path.join(out, "labels"))}
    labels = spark.read.parquet(paths["labels"])
    paths["map"] = write_table(suppliers.supplier_map(labels), os.path.join(out, "supplier_map"))
    master = suppliers.supplier_master(labels, spark.read.parquet(paths["map"]))
    paths["suppliers"] = write_table(master, os.path.join(out, "suppliers"))
    return paths


def supplier_master(spark: SparkSession, folder: str) -> DataFrame:
    """Run the linking of suppliers and return the supplier list."""
    return spark.read.parquet(run_supplier_master(spark, folder)["suppliers"])


def run_quotes_from_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> dict[str, str]:
    """Decode price-quote workbook files and write their cells, assumptions and typed offers, the files
    that can't be read, and the workbooks without a header row. Of several files with one path the
    newest counts."""
    out = _out(spark, "quote-files", out_dir)
    files = spark.read.parquet(table_path(folder, "workbook_files"))
    newest = files.groupBy("path").agg(F.max(F.struct("file_mtime", "file_id")).alias("newest")).select("newest.file_id")
    files = files.join(newest, "file_id", "left_semi")
    sheets_read = (quote_ops.QUOTE_SHEET, quote_ops.ASSUMPTIONS_SHEET)
    decoded = spark.read.parquet(write_table(decode_files(spread(files), sheets_read), os.path.join(out, "decoded")))
    paths = {"cells": write_table(decoded.where("sheet is not null").drop("doc_modified", "problem"), os.path.join(out, "quote_cells"))}
    documents = decoded.where("sheet is null").select("source", "doc_modified", "problem")
    paths["unreadable"] = write_table(documents.where("problem is not null").drop("doc_modified"), os.path.join(out, "unreadable_files"))
    cells = spark.read.parquet(paths["cells"])
    paths["headers"] = write_table(quote_ops.workbook_layouts(cells), os.path.join(out, "header_rows"))
    wb = quote_ops.QuoteWorkbooks(cells, layouts=spark.read.parquet(paths["headers"]))
    paths["missing_headers"] = write_table(
        wb.headers.filter(F.col("header_row").isNull()), os.path.join(out, "workbooks_without_header"))
    paths["assumptions"] = write_table(quote_ops.extract_assumptions(cells), os.path.join(out, "assumptions"))
    updated = documents.join(files.select(F.col("path").alias("source"), "file_mtime"), "source").select(
        "source", F.coalesce("doc_modified", F.col("file_mtime").cast("timestamp_ntz")).alias("last_update"))
    offers = wb.clean().select(*quote_ops.OFFER_COLUMNS).join(updated, "source")
    paths["offers"] = write_table(offers, os.path.join(out, "offers"))
    return paths


def quotes_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the quote workbook files and return their typed offers, as written."""
    return spark.read.parquet(run_quotes_from_files(spark, folder)["offers"])
