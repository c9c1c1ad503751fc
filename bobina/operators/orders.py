"""Purchase-order lines: typing, lookups, measures and delivery status.

The prepared fact (:func:`prepare_order_lines`) is the single input of every spend, backlog,
supplier, buyer and price report. It is built with narrow projections and two broadcast lookups,
so preparing it never shuffles the (large) order-line table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bobina.functions.dates import parse_dates
from bobina.functions.numbers import coerce_number
from bobina.functions.text import strip_ws
from bobina.operators.joins import join_small
from bobina.operators.staging import fence
from bobina.sources.tables import (
    PAYMENT_TERMS_SCHEMA, PO_LINES_REQUIRED, PO_LINES_SCHEMA, SUPPLIER_GROUPS_SCHEMA, conform,
)

# Report date of the order analyses; lines confirmed before it and still open are overdue.
DEFAULT_AS_OF = dt.datetime(2026, 7, 1)
NO_GROUP = "Sem grupo"
NOT_AVAILABLE = "N/A"

DATE_COLUMNS = ("order_date", "desired_date", "conf_date", "delivery_date")
NUMBER_COLUMNS = ("order_qty", "open_qty", "delivered_qty", "pos_value", "price_hc", "price", "conv_rate")


def lookup_key(col: Column) -> Column:
    """Join key of a code cell: white space stripped, one trailing '.0' removed ('250.0' -> '250')."""
    return F.regexp_replace(strip_ws(col.cast("string")), r"\.0$", "")


def parse_order_dates(lines: DataFrame) -> DataFrame:
    """The four date cells of each line as ``timestamp_ntz``."""
    lines = conform(lines, PO_LINES_SCHEMA, PO_LINES_REQUIRED)
    return parse_dates(lines.select("line_id", *DATE_COLUMNS), {c: c for c in DATE_COLUMNS})


def coerce_order_numbers(lines: DataFrame) -> DataFrame:
    """The number cells of each line as doubles, strictly; ``pos_value`` is output as ``spend``."""
    lines = conform(lines, PO_LINES_SCHEMA, PO_LINES_REQUIRED)
    return lines.select(
        "line_id",
        *[coerce_number(F.col(c)).alias("spend" if c == "pos_value" else c) for c in NUMBER_COLUMNS],
    )


def supplier_group_lookup(groups: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per group key (and ``by``): the description of the lowest sheet row with that key."""
    groups = conform(groups, SUPPLIER_GROUPS_SCHEMA, keep=by)
    return (
        groups.withColumn("_group_key", lookup_key(F.col("group_number")))
        .filter(F.col("_group_key").isNotNull())
        .groupBy(*by, "_group_key")
        .agg(F.min(F.struct("row_idx", "description")).alias("_g"))
        .select(*by, "_group_key", F.col("_g.description").alias("_group_description"))
    )


def payment_term_lookup(terms: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per term key (and ``by``): description and maturity days of the lowest sheet row with that key."""
    terms = conform(terms, PAYMENT_TERMS_SCHEMA, keep=by)
    return (
        terms.withColumn("_term_key", lookup_key(F.col("payment_term")))
        .filter(F.col("_term_key").isNotNull())
        .groupBy(*by, "_term_key")
        .agg(F.min(F.struct("row_idx", "term_description", "maturity_days")).alias("_t"))
        .select(
            *by, "_term_key",
            F.col("_t.term_description").alias("term_description"),
            coerce_number(F.col("_t.maturity_days")).alias("maturity_days"),
        )
    )


def attach_supplier_groups(lines: DataFrame, groups: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``supplier_group`` by group code; 'Sem grupo' when unmatched or without description.
    With ``by``, lines only find groups that agree in those columns."""
    keyed = lines.withColumn("_group_key", lookup_key(F.col("supplier_group")))
    return (
        join_small(keyed, supplier_group_lookup(groups, by), [*by, "_group_key"])
        .withColumn("supplier_group", F.coalesce(F.col("_group_description"), F.lit(NO_GROUP)))
        .drop("_group_key", "_group_description")
    )


def attach_payment_terms(lines: DataFrame, terms: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``term_description`` and ``maturity_days`` by payment-term code; NULL when unmatched."""
    keyed = lines.withColumn("_term_key", lookup_key(F.col("payment_terms")))
    return join_small(keyed, payment_term_lookup(terms, by), [*by, "_term_key"]).drop("_term_key")


def measure_columns(typed: DataFrame) -> dict[str, Column]:
    """Spend, quantities (NULL as 0), open value, fill rate, order month and year of typed lines.

    ``typed`` has the parsed numbers (``spend``, ``order_qty``, ...) and ``order_date``.
    """
    spend = F.coalesce(F.col("spend"), F.lit(0.0))
    order_qty = F.coalesce(F.col("order_qty"), F.lit(0.0))
    open_qty = F.coalesce(F.col("open_qty"), F.lit(0.0))
    delivered_qty = F.coalesce(F.col("delivered_qty"), F.lit(0.0))
    ordered = order_qty > 0
    return {
        "spend": spend,
        "order_qty": order_qty,
        "open_qty": open_qty,
        "delivered_qty": delivered_qty,
        "open_value": F.when(ordered, spend * (open_qty / order_qty)).otherwise(F.lit(0.0)),
        "fill_rate": F.when(ordered, delivered_qty / order_qty),
        "order_month": F.date_format(F.col("order_date"), "yyyy-MM"),
        "order_year": F.year(F.col("order_date")),
    }


def status_columns(as_of: dt.datetime = DEFAULT_AS_OF) -> dict[str, Column]:
    """Open, overdue and at-risk flags and whole days late, from ``open_qty`` and the dates."""
    report = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    conf = F.col("conf_date")
    is_open = F.coalesce(F.col("open_qty"), F.lit(0.0)) > 0
    is_overdue = is_open & conf.isNotNull() & (conf < report)
    is_risk = is_open & conf.isNotNull() & F.col("desired_date").isNotNull() & (conf > F.col("desired_date"))
    return {
        "is_open": is_open,
        "is_overdue": is_overdue,
        "is_risk": is_risk,
        "days_late": F.when(is_overdue, F.timestamp_diff("DAY", conf, report)).otherwise(F.lit(0)).cast("bigint"),
    }


def _typed_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    lines = conform(lines, PO_LINES_SCHEMA, PO_LINES_REQUIRED, keep)
    numbers = lines.withColumns(
        {("spend" if c == "pos_value" else c): coerce_number(F.col(c)) for c in NUMBER_COLUMNS})
    return parse_dates(numbers, {c: c for c in DATE_COLUMNS})


def order_line_measures(lines: DataFrame) -> DataFrame:
    """Per line: spend and quantities with defaults, open value, fill rate, order month and year."""
    typed = _typed_lines(lines)
    m = measure_columns(typed)
    return typed.select("line_id", *[m[c].alias(c) for c in (
        "spend", "order_qty", "open_qty", "delivered_qty", "open_value", "fill_rate",
        "order_month", "order_year")])


def delivery_status(lines: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per line: open, overdue and at-risk flags on ``as_of`` and whole days late."""
    typed = _typed_lines(lines)
    s = status_columns(as_of)
    return typed.select("line_id", *[s[c].alias(c) for c in ("is_open", "is_overdue", "is_risk", "days_late")])


PREPARED_COLUMNS = (
    "line_id", "order_no", "pos_no", "supplier_name", "supplier_group", "supplier_country", "buyer",
    "currency", "part_no", "part_name", "term_description", "maturity_days", "order_date",
    "desired_date", "conf_date", "delivery_date", "order_qty", "open_qty", "delivered_qty", "spend",
    "price_hc", "open_value", "fill_rate", "is_open", "is_overdue", "is_risk", "days_late",
    "order_month", "order_year",
)


def prepare_order_lines(
    lines: DataFrame, groups: DataFrame, terms: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
    columns: tuple[str, ...] = PREPARED_COLUMNS, by: tuple[str, ...] = (),
) -> DataFrame:
    """The prepared order-line fact: typed, enriched with both lookups, measured and flagged.

    One row per source line; repeated positions stay separate rows. Missing text becomes 'N/A'.
    Only ``columns`` are computed (a report asks for what it reads, so unused cells are never
    parsed); other columns of ``lines`` among them pass through. With ``by``, such as the workbook a
    line comes from, lookups hold within these columns only. The result is fenced (:func:`~bobina.operators.staging.fence`) so report filters on
    parsed values do not re-run the parsing.
    """
    extra = tuple(c for c in columns if c not in PREPARED_COLUMNS)
    typed = _typed_lines(lines, tuple(dict.fromkeys((*extra, *by))))
    m = measure_columns(typed)
    measured = typed.withColumns(m)
    flagged = measured.withColumns(status_columns(as_of))
    enriched = attach_payment_terms(attach_supplier_groups(flagged, groups, by), terms, by)
    na = F.lit(NOT_AVAILABLE)
    full = enriched.select(
        "line_id", "order_no", "pos_no",
        F.coalesce("supplier_name", na).alias("supplier_name"),
        "supplier_group",
        F.coalesce("supplier_country", na).alias("supplier_country"),
        F.coalesce("clerk_name", na).alias("buyer"),
        F.coalesce("currency", na).alias("currency"),
        F.coalesce("part_no", na).alias("part_no"),
        F.coalesce("part_name", na).alias("part_name"),
        "term_description", "maturity_days", *DATE_COLUMNS,
        "order_qty", "open_qty", "delivered_qty", "spend", "price_hc", "open_value", "fill_rate",
        "is_open", "is_overdue", "is_risk", "days_late", "order_month", "order_year", *extra,
    )
    return fence(full.select(*columns))
