"""The output-writing jobs: tables, partitions and exports land where they should."""

import glob
import os

import pytest

from bobina.plans import jobs
from bobina.sources.exports import BOM, read_csv_export
from bobina.sources.tables import MissingColumnsError


def test_order_job(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    paths = jobs.run_order_lines_prepared(spark, folder, scratch)
    years = sorted(os.path.basename(p) for p in glob.glob(os.path.join(paths["prepared"], "order_year=*")))
    assert years and all(y.startswith("order_year=") for y in years)
    fact = jobs.read_prepared(spark, paths["prepared"])
    assert fact.count() == spark.read.parquet(os.path.join(folder, "po_lines.parquet")).count()
    summary = spark.read.parquet(paths["spend_summary"]).first()
    assert summary.open_lines == fact.filter("is_open").count()
    part = sorted(glob.glob(os.path.join(paths["follow_up_list"], "part-*")))[0]
    assert open(part, "rb").read().startswith((BOM + "line_id;").encode("utf-8"))
    follow = read_csv_export(spark, paths["follow_up_list"])
    assert follow.count() == summary.open_lines


def test_receipt_job_requires_sheet_columns(spark, data_root, scratch):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "receipts.parquet")).drop("month_year")
    broken = os.path.join(scratch, "broken")
    os.makedirs(broken)
    raw.write.parquet(os.path.join(broken, "receipts.parquet"))
    with pytest.raises(MissingColumnsError, match="month_year"):
        jobs.run_paper_receipts_report(spark, broken, os.path.join(scratch, "out"))


def test_receipt_and_quote_jobs(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    receipts = jobs.run_paper_receipts_report(spark, folder, os.path.join(scratch, "receipts"))
    detail = spark.read.parquet(receipts["detail"])
    assert [r["rank"] for r in detail.orderBy("rank").select("rank").collect()] == list(range(1, detail.count() + 1))
    assert spark.read.parquet(receipts["grid"]).count() % 12 == 0
    quotes = jobs.run_quote_comparison(spark, folder, os.path.join(scratch, "quotes"))
    comparison = spark.read.parquet(quotes["comparison"])
    export = read_csv_export(spark, quotes["export"])
    assert export.count() == comparison.count() > 0
    audit = spark.read.parquet(quotes["audit"])
    assert audit.agg({"final_count": "sum"}).first()[0] == comparison.count()
