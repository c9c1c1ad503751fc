"""Received volume and weighted cost per month, kept current while receipt books land. Each row is
cleaned on its own; rows filed in a later year's book still count in their own month."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bobina.operators.ranking import exact_sum
from bobina.operators.receipts import clean_receipts
from bobina.session import run_folder
from bobina.sources.tables import RECEIPTS_SCHEMA, table_path
from bobina.streaming.common import read_stream, write_each_batch


def monthly_volume_totals(receipts: DataFrame) -> DataFrame:
    clean = clean_receipts(receipts)
    return clean.groupBy("year", "month").agg(
        exact_sum(F.col("quantity_kg")).alias("kg_exact"),
        exact_sum(F.col("value_eur")).alias("eur_exact"),
    )


def finish_monthly_volume(totals: DataFrame) -> DataFrame:
    kg = F.col("kg_exact").cast("double")
    return totals.select(
        "year", "month", kg.alias("quantity_kg"), (kg / 1000).alias("quantity_ton"),
        F.col("eur_exact").cast("double").alias("value_eur"),
        F.when(F.col("kg_exact") != 0, F.col("eur_exact").cast("double") / kg).alias("eur_per_kg"),
    )


def run_receipt_volume_stream(spark: SparkSession, landing: str, out_dir: str, glob: str | None = None,
                              available_now: bool = True):
    """Keep ``<out_dir>/monthly_volume`` current from receipt books landing in ``landing``."""
    receipts = read_stream(spark, landing, RECEIPTS_SCHEMA, glob)
    return write_each_batch(monthly_volume_totals(receipts), os.path.join(out_dir, "monthly_volume"),
                            os.path.join(out_dir, "checkpoint"), finish_monthly_volume, available_now)


def receipt_volume_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's receipts through the monthly volume job; return the result table."""
    out = run_folder(spark, "receipt-volume-stream")
    run_receipt_volume_stream(spark, table_path(folder, "receipts"), out)
    return spark.read.parquet(os.path.join(out, "monthly_volume"))
