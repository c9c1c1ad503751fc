"""Order reports kept current while order extracts land: spend per order month and the open-value
aging buckets. Lines posted in a later extract still add to their own order month."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bobina.operators import order_reports
from bobina.operators.orders import DEFAULT_AS_OF, _typed_lines, measure_columns, status_columns
from bobina.operators.ranking import exact_sum
from bobina.operators.staging import fence
from bobina.session import run_folder
from bobina.sources.tables import PO_LINES_SCHEMA, table_path
from bobina.streaming.common import read_stream, write_each_batch


def measured_lines(lines: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per-line measures and status of raw order lines (row by row, so it runs on a stream)."""
    typed = _typed_lines(lines)
    measured = typed.withColumns(measure_columns(typed))
    return fence(measured.withColumns(status_columns(as_of)).select(
        "spend", "order_month", "open_value", "is_open", "days_late"))


def monthly_spend_totals(lines: DataFrame) -> DataFrame:
    """Exact spend per order month of raw lines (a streaming aggregation)."""
    m = measured_lines(lines).filter(F.col("order_month").isNotNull())
    return m.groupBy("order_month").agg(exact_sum(F.col("spend")).alias("spend_exact"))


def finish_monthly_spend(totals: DataFrame) -> DataFrame:
    return totals.select("order_month", F.col("spend_exact").cast("double").alias("spend"))


def aging_totals(lines: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Exact open value of open lines per aging bucket (a streaming aggregation)."""
    m = measured_lines(lines, as_of).filter(F.col("is_open"))
    return m.groupBy(order_reports.aging_bucket(F.col("days_late")).alias("bucket")).agg(
        exact_sum(F.col("open_value")).alias("open_exact"))


def finish_aging(totals: DataFrame) -> DataFrame:
    """All six buckets in order, 0 for buckets without open lines."""
    buckets = totals.sparkSession.createDataFrame(
        [(label, order) for label, order, _, _ in order_reports.AGING_BUCKETS], "bucket string, bucket_order int")
    return buckets.join(F.broadcast(totals), "bucket", "left").select(
        "bucket", "bucket_order", F.coalesce(F.col("open_exact").cast("double"), F.lit(0.0)).alias("open_value"))


def run_monthly_spend_stream(spark: SparkSession, landing: str, out_dir: str, glob: str | None = None,
                             available_now: bool = True):
    """Keep ``<out_dir>/monthly_spend`` current from order extracts landing in ``landing``."""
    lines = read_stream(spark, landing, PO_LINES_SCHEMA, glob)
    return write_each_batch(monthly_spend_totals(lines), os.path.join(out_dir, "monthly_spend"),
                            os.path.join(out_dir, "checkpoint"), finish_monthly_spend, available_now)


def run_backlog_aging_stream(spark: SparkSession, landing: str, out_dir: str, glob: str | None = None,
                             available_now: bool = True, as_of: dt.datetime = DEFAULT_AS_OF):
    """Keep ``<out_dir>/backlog_aging`` current from order extracts landing in ``landing``."""
    lines = read_stream(spark, landing, PO_LINES_SCHEMA, glob)
    return write_each_batch(aging_totals(lines, as_of), os.path.join(out_dir, "backlog_aging"),
                            os.path.join(out_dir, "checkpoint"), finish_aging, available_now)


def monthly_spend_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's order lines through the monthly spend job; return the result table."""
    out = run_folder(spark, "monthly-spend-stream")
    run_monthly_spend_stream(spark, table_path(folder, "po_lines"), out)
    return spark.read.parquet(os.path.join(out, "monthly_spend"))


def backlog_aging_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's order lines through the aging job; return the result table."""
    out = run_folder(spark, "backlog-aging-stream")
    run_backlog_aging_stream(spark, table_path(folder, "po_lines"), out)
    return spark.read.parquet(os.path.join(out, "backlog_aging"))
