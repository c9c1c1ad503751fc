"""Source tables as they arrive from the spreadsheets: every cell a workbook may hold as text is text.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. The declared schemas below are the
raw extract layouts; streaming readers need them, and batch readers use them to give absent
optional columns typed NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()

# Purchase-order positions (sheet T001).
PO_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_file", S),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("order_no", S),
    T.StructField("pos_no", T.IntegerType()),
    T.StructField("supplier_name", S),
    T.StructField("supplier_group", S),
    T.StructField("supplier_country", S),
    T.StructField("clerk_name", S),
    T.StructField("currency", S),
    T.StructField("part_no", S),
    T.StructField("part_name", S),
    T.StructField("payment_terms", S),
    T.StructField("order_date", S),
    T.StructField("desired_date", S),
    T.StructField("conf_date", S),
    T.StructField("delivery_date", S),
    T.StructField("order_qty", S),
    T.StructField("open_qty", S),
    T.StructField("delivered_qty", S),
    T.StructField("pos_value", S),
    T.StructField("price_hc", S),
    T.StructField("price", S),
    T.StructField("conv_rate", S),
])
PO_LINES_REQUIRED = ("line_id", "order_no", "pos_no")

# Goods received of paper (sheet PAPER BASE).
RECEIPTS_SCHEMA = T.StructType([
    T.StructField("receipt_id", T.LongType()),
    T.StructField("source_file", S),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("supplier_name", S),
    T.StructField("mat_description", S),
    T.StructField("material_group", S),
    T.StructField("quantity_kg", S),
    T.StructField("value_eur", S),
    T.StructField("month_year", S),
])
# The six sheet columns a receipt book must have.
RECEIPTS_REQUIRED = (
    "supplier_name", "mat_description", "material_group", "quantity_kg", "value_eur", "month_year",
)

# Cells of price-quote workbooks, header-less and zero-based.
QUOTE_CELLS_SCHEMA = T.StructType([
    T.StructField("source", S),
    T.StructField("sheet", S),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("col_idx", T.IntegerType()),
    T.StructField("kind", S),
    T.StructField("value", S),
])

WORKBOOKS_SCHEMA = T.StructType([
    T.StructField("source", S),
    T.StructField("subject", S),
    T.StructField("business_unit", S),
    T.StructField("doc_modified", T.TimestampNTZType()),
    T.StructField("file_mtime", T.TimestampNTZType()),
    T.StructField("size_bytes", T.LongType()),
])

SUPPLIER_GROUPS_SCHEMA = T.StructType([
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("group_number", S),
    T.StructField("description", S),
])

PAYMENT_TERMS_SCHEMA = T.StructType([
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("payment_term", S),
    T.StructField("term_description", S),
    T.StructField("maturity_days", S),
])

SCHEMAS = {
    "po_lines": PO_LINES_SCHEMA,
    "receipts": RECEIPTS_SCHEMA,
    "quote_cells": QUOTE_CELLS_SCHEMA,
    "sheet_cells": QUOTE_CELLS_SCHEMA,
    "workbooks": WORKBOOKS_SCHEMA,
    "supplier_groups": SUPPLIER_GROUPS_SCHEMA,
    "payment_terms": PAYMENT_TERMS_SCHEMA,
}


FACT_TABLES = ("po_lines", "receipts", "quote_cells", "sheet_cells")


class MissingColumnsError(ValueError):
    """A source lacks columns a job cannot run without."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, required: tuple[str, ...] = (), keep: tuple[str, ...] = ()) -> DataFrame:
    """Project ``df`` onto ``schema``: known columns cast to their type, absent ones typed NULLs.
    The columns in ``keep`` follow as they are.

    Raises :class:`MissingColumnsError` naming every absent required column.
    """
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType))
        .alias(f.name)
        for f in schema.fields
    ], *[c for c in keep if c not in schema.names])


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer splits than the cluster has cores (for example one
    large row group) over all cores; inputs with enough splits are left as they are."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_table(spark: SparkSession, folder: str, name: str,
               required: tuple[str, ...] = ()) -> DataFrame:
    """Read source table ``name`` from ``folder``, conformed to its declared schema.

    Fact tables (order lines, receipts, quote cells) are spread over the cluster's cores when they
    arrive in fewer splits; the small lookups are read as they are.
    """
    df = conform(spark.read.parquet(table_path(folder, name)), SCHEMAS[name], required)
    return spread(df) if name in FACT_TABLES else df
