"""The deduplicated quotes table, maintained as quote workbooks arrive.

A delivery is a folder in which the cells of one or more workbooks (sources) land, in one or several
files. Its files may reach different micro-batches, so all cells are kept: each batch adds its own and
analyses every workbook it touches again, from all cells of the workbook's newest delivery so far.
Whatever way the files fall into batches, the table ends up the same.

The offers are appended under the batch number, together with one version row per source
(``has_header`` false records a skipped workbook). The current table is the offers of each source's
latest version, so a workbook sent again in a new delivery replaces its earlier version. Batch outputs
are written to folders named by batch number, so a batch re-run after a failure overwrites only itself;
the stream checkpoint makes a restarted job continue after the last committed batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bobina.operators.quotes import OFFER_COLUMNS, QuoteWorkbooks
from bobina.session import run_folder
from bobina.sources.tables import QUOTE_CELLS_SCHEMA, table_path


BUCKETS = 64  # folders that the kept cells are divided into by source


def latest_delivery_cells(cells: DataFrame) -> DataFrame:
    """Cells of the newest delivery of each source: the one whose first file is the latest (then by path)."""
    deliveries = cells.groupBy("source", "delivery").agg(F.min("file_time").alias("began"))
    latest = deliveries.groupBy("source").agg(F.max(F.struct("began", "delivery")).alias("v")).select("source", "v.delivery")
    return cells.join(latest, ["source", "delivery"], "left_semi").select(*QUOTE_CELLS_SCHEMA.names)


def upsert_batch(cells: DataFrame, batch_id: int, table_dir: str) -> None:
    """Keep the cells of one batch, and record the offers and version of every workbook among them."""
    if cells.isEmpty():
        return
    spark = cells.sparkSession
    kept = os.path.join(table_dir, "cells")
    bucket = F.pmod(F.xxhash64("source"), F.lit(BUCKETS)).cast("int")
    here = f"{kept}/batch_id={batch_id}"
    cells.withColumn("bucket", bucket).write.mode("overwrite").partitionBy("bucket").parquet(here)
    touched = spark.read.parquet(here).select("bucket", "source").distinct()
    buckets = [row.bucket for row in touched.select("bucket").distinct().collect()]  # at most BUCKETS
    workbooks = spark.read.parquet(kept).filter(F.col("bucket").isin(buckets) & (F.col("batch_id") <= batch_id)).join(
        touched.select("source"), "source", "left_semi")
    wb = QuoteWorkbooks(latest_delivery_cells(workbooks))
    offers = wb.deduped().select(*OFFER_COLUMNS)
    offers.write.mode("overwrite").parquet(os.path.join(table_dir, "offers", f"batch_id={batch_id}"))
    versions = touched.select("source").join(wb.headers.select("source", "header_row"), "source", "left")
    versions.select(
        "source", F.col("header_row").isNotNull().alias("has_header"),
    ).write.mode("overwrite").parquet(os.path.join(table_dir, "versions", f"batch_id={batch_id}"))


def current_quotes(spark: SparkSession, table_dir: str) -> DataFrame:
    """The maintained table: offers of every source's latest version."""
    versions = spark.read.parquet(os.path.join(table_dir, "versions"))
    latest = versions.groupBy("source").agg(F.max("batch_id").alias("batch_id"))
    offers = spark.read.parquet(os.path.join(table_dir, "offers"))
    return offers.join(latest, ["source", "batch_id"], "left_semi").select(*OFFER_COLUMNS)


def skipped_workbooks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sources whose latest version has no header row."""
    versions = spark.read.parquet(os.path.join(table_dir, "versions"))
    latest = versions.groupBy("source").agg(F.max(F.struct("batch_id", "has_header")).alias("v"))
    return latest.filter(~F.col("v.has_header")).select("source", F.col("v.batch_id").alias("batch_id"))


def run_quote_dedupe_incremental(spark: SparkSession, landing: str, table_dir: str, glob: str | None = None,
                                 max_files_per_trigger: int | None = None, available_now: bool = True):
    """Upsert quote workbooks landing in ``landing`` (Parquet cell files) into ``table_dir``."""
    reader = spark.readStream.schema(QUOTE_CELLS_SCHEMA).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    cells = reader.parquet(landing).select(
        "*", F.col("_metadata.file_modification_time").alias("file_time"),
        F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("delivery"))
    writer = (
        cells.writeStream.option("checkpointLocation", os.path.join(table_dir, "checkpoint"))
        .foreachBatch(lambda batch, batch_id: upsert_batch(batch, batch_id, table_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def quote_dedupe_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's quote cells into a maintained quotes table; return its current rows."""
    table_dir = run_folder(spark, "quote-dedupe-incremental")
    run_quote_dedupe_incremental(spark, table_path(folder, "quote_cells"), table_dir)
    return current_quotes(spark, table_dir)
