"""Report exports and job outputs.

CSV exports use ';' as separator, a header line and UTF-8; the byte-order mark that spreadsheet
programs need to detect UTF-8 is written by prefixing the first header name with U+FEFF, so each
part file starts with it. Tables are written as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BOM = "﻿"


def export_csv(df: DataFrame, path: str, sep: str = ";", bom: bool = True) -> str:
    """Write ``df`` as ';'-separated CSV with a header (and BOM) to folder ``path``."""
    if bom and df.columns:
        df = df.withColumnRenamed(df.columns[0], BOM + df.columns[0])
    (df.write.mode("overwrite").option("sep", sep).option("header", True)
     .option("encoding", "UTF-8").option("emptyValue", "").csv(path))
    return path


def read_csv_export(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read an export back as text columns, with the BOM removed from the first name."""
    df = spark.read.option("sep", sep).option("header", True).option("encoding", "UTF-8").csv(path)
    if df.columns and df.columns[0].startswith(BOM):
        df = df.withColumnRenamed(df.columns[0], df.columns[0][len(BOM):])
    return df


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a Parquet table (optionally partitioned) to folder ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
