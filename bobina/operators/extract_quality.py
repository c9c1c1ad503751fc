"""Which cells of the order extracts and receipt books are missing or unreadable.

Missing cells are counted without parsing. Every checked cell is parsed once; the unreadable ones are
kept as a quarantine table for correction, and the profile counts them from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bobina.functions.dates import parse_dates, parse_months
from bobina.functions.numbers import coerce_number, parse_amounts
from bobina.functions.text import strip_ws
from bobina.operators.orders import DATE_COLUMNS, NUMBER_COLUMNS
from bobina.sources.tables import PO_LINES_SCHEMA, RECEIPTS_SCHEMA, conform

ORDER_FIELDS = (*DATE_COLUMNS, *NUMBER_COLUMNS)
RECEIPT_FIELDS = ("quantity_kg", "value_eur", "month_year")
FILE_ROW = ("source_file", "row_idx")


def is_missing(cell: Column) -> Column:
    """NULL or nothing but white space."""
    return F.coalesce(strip_ws(cell) == "", F.lit(True))


def _unreadable(parsed: DataFrame, subject: str, fields: tuple[str, ...]) -> DataFrame:
    """Long form of the cells that have a text but no parsed value (``_<field>``)."""
    bad = F.array(*[F.when(F.col(f"_{f}").isNull() & ~is_missing(F.col(f)),
                           F.struct(F.lit(f).alias("field"), F.col(f).alias("text"))) for f in fields])
    return parsed.select(F.lit(subject).alias("subject"), *FILE_ROW, F.explode(F.array_compact(bad)).alias("cell")).select(
        "subject", *FILE_ROW, "cell.*")


def unreadable_cells(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Every cell that holds a text its column's rule can't read: subject, source_file, row_idx, field and text."""
    lines = conform(lines, PO_LINES_SCHEMA).select(*FILE_ROW, *ORDER_FIELDS)
    orders = parse_dates(lines, {f"_{c}": c for c in DATE_COLUMNS}).withColumns({f"_{c}": coerce_number(F.col(c)) for c in NUMBER_COLUMNS})
    receipts = conform(receipts, RECEIPTS_SCHEMA).select(*FILE_ROW, *RECEIPT_FIELDS)
    amounts = parse_amounts(receipts, {f"_{c}": c for c in RECEIPT_FIELDS[:2]}, repair_dots=False)
    books = parse_months(amounts, "_month_year", "month_year")
    return _unreadable(orders, "orders", ORDER_FIELDS).unionByName(_unreadable(books, "receipts", RECEIPT_FIELDS))


def _cell_counts(rows: DataFrame, subject: str, fields: tuple[str, ...]) -> DataFrame:
    counts = rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("cells"), *[F.count_if(is_missing(F.col(f))).alias(f) for f in fields])
    per_field = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("missing")) for f in fields]))
    return counts.select(F.lit(subject).alias("subject"), "source_file", "cells", per_field.alias("f")).select("subject", "source_file", "cells", "f.*")


def extract_quality(lines: DataFrame, receipts: DataFrame, unreadable: DataFrame) -> DataFrame:
    """Per file and checked column: cells, missing and unreadable ones, and the share of the latter in
    percent. ``unreadable`` comes from :func:`unreadable_cells`; columns without faults count 0."""
    cells = _cell_counts(conform(lines, PO_LINES_SCHEMA), "orders", ORDER_FIELDS).unionByName(
        _cell_counts(conform(receipts, RECEIPTS_SCHEMA), "receipts", RECEIPT_FIELDS))
    key = ("subject", "source_file", "field")
    faults = unreadable.groupBy(*[F.col(c).alias(f"of_{c}") for c in key]).agg(F.count(F.lit(1)).alias("n"))
    same = [cells[c].eqNullSafe(faults[f"of_{c}"]) for c in key]
    n = F.coalesce("n", F.lit(0))
    return cells.join(faults, same, "left").select(
        *key, "cells", "missing", n.alias("unreadable"), (n / F.col("cells") * 100).alias("unreadable_pct"))
