"""Workbook inventory over a folder holding the ``workbooks`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bobina.sources.tables import read_table
from bobina.sources.workbooks import workbook_freshness as freshness


def workbook_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Last update of every source workbook (document date, else file time) with its text."""
    return freshness(read_table(spark, folder, "workbooks"))
