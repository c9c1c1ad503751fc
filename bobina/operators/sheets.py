"""Order and receipt workbooks: rows of named columns from header-less cells.

Row 0 of a sheet names its columns. :func:`sheet_layouts` reads these rows once and keeps one row per
workbook with the place of every known column; the cells then find their column's name in it. Columns
may come in any order, and a workbook without a column affects its own rows only.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bobina.functions.numbers import coerce_number
from bobina.functions.text import clean_header
from bobina.operators.orders import NOT_AVAILABLE, PREPARED_COLUMNS, prepare_order_lines
from bobina.operators.quotes import has_value
from bobina.operators.receipts import CLEAN_COLUMNS, keep_receipts
from bobina.sources.tables import QUOTE_CELLS_SCHEMA, conform

ORDERS, GROUPS, TERMS, RECEIPTS = "T001", "Supplier Group", "Payment Terms", "PAPER BASE"
# Header texts of each sheet and the columns they become.
ORDER_SHEETS = {
    ORDERS: {
        "Order No.": "order_no", "Pos. No.": "pos_no", "Supplier Name": "supplier_name", "Supplier Group": "supplier_group",
        "Supplier's Country": "supplier_country", "Clerk name": "clerk_name", "Currency": "currency", "Part No.": "part_no",
        "Name": "part_name", "Paymentterms": "payment_terms", "Order Date": "order_date", "Desired Date": "desired_date",
        "Conf. Date": "conf_date", "Delivery Date": "delivery_date", "Order Qua.": "order_qty", "Pos. Open Qua": "open_qty",
        "Pos. Del. Qua.": "delivered_qty", "Pos. Value": "pos_value", "Price H. C.": "price_hc",
    },
    GROUPS: {"Group number": "group_number", "Description": "description"},
    TERMS: {"Payment Term": "payment_term", "Payment Term Description": "term_description", "Maturity days": "maturity_days"},
}
RECEIPT_SHEETS = {
    RECEIPTS: {
        "Supplier name": "supplier_name", "Mat Description": "mat_description", "Quantity KG": "quantity_kg",
        "Value EUR": "value_eur", "Month.Year": "month_year", "Material Group": "material_group",
    },
}


def known_headers(sheets: Mapping[str, Mapping[str, str]]) -> Column:
    """All expected (sheet, header, name) as an array."""
    return F.array(*[F.struct(F.lit(sheet).alias("sheet"), F.lit(header).alias("header"), F.lit(name).alias("name"))
                     for sheet, headers in sheets.items() for header, name in headers.items()])


def sheet_layouts(cells: DataFrame, sheets: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """One row per workbook that has any of the ``sheets``: ``found``, the known headers in row 0 as
    (sheet, name, col_idx), and ``present``, the names of its sheets.

    Headers match exactly after white space is trimmed and its runs are made one space. Of repeated
    headers the leftmost counts.
    """
    cells = conform(cells, QUOTE_CELLS_SCHEMA).filter(F.col("sheet").isin(*sheets))
    top = (F.col("row_idx") == 0) & has_value(F.col("value"))
    title = F.when(top, clean_header(F.col("value")))
    per_title = cells.groupBy("source", "sheet", title.alias("title")).agg(F.min(F.when(top, F.col("col_idx"))).alias("col_idx"))
    name = F.filter(known_headers(sheets), lambda k: (k.sheet == F.col("sheet")) & (k.header == F.col("title")))
    named = per_title.withColumn("name", F.try_element_at(name, F.lit(1))["name"])
    return named.groupBy("source").agg(
        F.collect_list(F.when(F.col("name").isNotNull(), F.struct("sheet", "name", "col_idx"))).alias("found"),
        F.collect_set("sheet").alias("present"))


def has_columns(sheet: str, *names: str) -> Column:
    """Whether a workbook's layout has all these columns of a sheet."""
    here = F.transform(F.filter("found", lambda f: f.sheet == sheet), lambda f: f["name"])
    return F.size(F.array_except(F.array(*map(F.lit, names)), here)) == 0


def missing_columns(layouts: DataFrame, sheets: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """What each workbook lacks: (source, sheet, header), with a NULL header where the whole sheet is missing."""
    absent = F.filter(known_headers(sheets), lambda k: ~F.exists("found", lambda f: (f.sheet == k.sheet) & (f["name"] == k["name"])))
    named = F.transform(absent, lambda k: F.struct(
        k.sheet.alias("sheet"), F.when(F.array_contains("present", k.sheet), k.header).alias("header")))
    return layouts.select("source", F.explode(F.array_distinct(named)).alias("m")).select("source", "m.*")


def sheet_rows(cells: DataFrame, layouts: DataFrame, sheet: str, names: Mapping[str, str], kinds: tuple[str, ...] = ()) -> DataFrame:
    """One row per row below the header that has a cell in a known column: source, row_idx, the text
    of each column, and ``<name>_kind`` for the columns in ``kinds``. Missing columns and cells are NULL."""
    here = F.filter("found", lambda f: f.sheet == sheet)
    places = layouts.select("source", F.map_from_entries(F.transform(here, lambda f: F.struct(f.col_idx, f["name"]))).alias("names"))
    body = conform(cells, QUOTE_CELLS_SCHEMA).filter((F.col("sheet") == sheet) & (F.col("row_idx") > 0) & has_value(F.col("value")))
    named = body.join(places, "source").withColumn("name", F.try_element_at("names", F.col("col_idx"))).filter("name is not null")
    value = lambda column, name: F.max(F.when(F.col("name") == name, F.col(column)))
    return named.groupBy("source", "row_idx").agg(
        *[value("value", name).alias(name) for name in names.values()], *[value("kind", name).alias(f"{name}_kind") for name in kinds])


SHEET_LINE_COLUMNS = ("source", "row_idx", *(c for c in PREPARED_COLUMNS if c != "line_id"))


def order_lines_from_sheets(cells: DataFrame, layouts: DataFrame) -> DataFrame:
    """The prepared order lines of order workbooks, by source and row.

    Groups and payment terms come from the workbook's own lookup sheets. Where a workbook lacks a
    column that a lookup needs, the group is 'N/A', or the term is 'N/A' without maturity days.
    """
    rows = {sheet: sheet_rows(cells, layouts, sheet, names) for sheet, names in ORDER_SHEETS.items()}
    number = coerce_number(F.col("pos_no"))
    whole = F.when(number == F.floor(number), number.try_cast("int"))
    able = layouts.select(
        "source", (has_columns(ORDERS, "supplier_group") & has_columns(GROUPS, "group_number", "description")).alias("has_groups"),
        (has_columns(ORDERS, "payment_terms") & has_columns(TERMS, "payment_term", "term_description", "maturity_days")).alias("has_terms"))
    lines = rows[ORDERS].withColumns({"pos_no": whole, "line_id": F.lit(None).cast("long")}).join(able, "source")
    prepared = prepare_order_lines(lines, rows[GROUPS], rows[TERMS], by=("source",),
                                   columns=(*PREPARED_COLUMNS, "source", "row_idx", "has_groups", "has_terms"))
    na = F.lit(NOT_AVAILABLE)
    return prepared.withColumns({
        "supplier_group": F.when(F.col("has_groups"), F.col("supplier_group")).otherwise(na),
        "term_description": F.when(F.col("has_terms"), F.col("term_description")).otherwise(na),
        "maturity_days": F.when(F.col("has_terms"), F.col("maturity_days")),
    }).select(*SHEET_LINE_COLUMNS)


SHEET_RECEIPT_COLUMNS = ("source", "row_idx", *(c for c in CLEAN_COLUMNS if c != "receipt_id"))


def receipts_from_sheets(cells: DataFrame, layouts: DataFrame) -> DataFrame:
    """The cleaned receipts of the receipt workbooks that have all six columns, by source and row.

    Number cells give their number; text amounts are read as in receipt books, and dates are no amounts.
    """
    names = RECEIPT_SHEETS[RECEIPTS]
    complete = layouts.filter(has_columns(RECEIPTS, *names.values()))
    amounts = ("quantity_kg", "value_eur")
    rows = sheet_rows(cells, complete, RECEIPTS, names, kinds=amounts)
    given = {c: F.when(F.col(f"{c}_kind") == "number", coerce_number(F.col(c))) for c in amounts}
    texts = {c: F.when(~F.col(f"{c}_kind").isin("number", "datetime"), F.col(c)) for c in amounts}
    rows = rows.withColumns({f"{c}_given": number for c, number in given.items()}).withColumns(texts)
    return keep_receipts(rows, ("source", "row_idx"), given={c: f"{c}_given" for c in amounts}).select(*SHEET_RECEIPT_COLUMNS)
