"""Order analyses over a folder of source tables (``po_lines``, ``supplier_groups``,
``payment_terms``). Each function takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bobina.functions.text import normalize_key
from bobina.operators import order_reports as reports
from bobina.operators import orders as ops
from bobina.operators import positions, prices
from bobina.operators.facets import facet_values, filter_facets
from bobina.sources.tables import PO_LINES_REQUIRED, PO_LINES_SCHEMA, read_table

# Facets a buyer can select on the order dashboards, in display order.
ORDER_FACETS = ("order_year", "supplier_group", "buyer", "supplier_name", "supplier_country", "currency")
# Selections of the standard filtered view: orders of 2025 and 2026 in euros or dollars.
STANDARD_ORDER_SELECTION = {
    "order_year": [2025, 2026],
    "currency": ["EUR", "USD"],
    "supplier_group": [],
    "buyer": [],
    "supplier_name": [],
    "supplier_country": [],
}


def po_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order-line extract rows, conformed to the declared layout."""
    return read_table(spark, folder, "po_lines", PO_LINES_REQUIRED)


# Columns of the prepared fact each report reads; only these are parsed.
SUMMARY = ("spend", "is_open", "is_overdue", "open_value", "order_no", "supplier_name", "part_no",
           "delivered_qty", "order_qty", "maturity_days", "supplier_country")
SCORECARD = ("supplier_group", "supplier_name", "spend", "order_no", "open_value", "maturity_days", "fill_rate")
BUYERS = ("buyer", "spend", "order_no", "supplier_name", "fill_rate", "maturity_days", "open_value")
SUPPLIER_ABC = ("supplier_name", "spend", "order_no")
ITEM_ABC = ("part_no", "part_name", "spend", "order_no", "price_hc")
PRICES = ("line_id", "part_no", "part_name", "supplier_name", "order_date", "price_hc")
SUPPLIER_VIEW = ("supplier_name", "spend", "order_no", "maturity_days", "is_open", "is_overdue",
                 "open_value", "days_late", "fill_rate", "is_risk")


def prepared_lines(spark: SparkSession, folder: str, columns: tuple[str, ...] = ops.PREPARED_COLUMNS) -> DataFrame:
    """The prepared order-line fact of the folder's extracts, limited to ``columns``."""
    return ops.prepare_order_lines(
        po_lines(spark, folder),
        read_table(spark, folder, "supplier_groups"),
        read_table(spark, folder, "payment_terms"),
        columns=tuple(dict.fromkeys(columns)),
    )


def normalize_supplier_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct supplier spelling with its matching key and line count."""
    counts = po_lines(spark, folder).groupBy("supplier_name").agg(F.count(F.lit(1)).alias("lines"))
    return counts.select("supplier_name", normalize_key(F.col("supplier_name")).alias("supplier_key"), "lines")


def coerce_order_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Number cells of each line as strict doubles (no locale handling, no defaults)."""
    return ops.coerce_order_numbers(po_lines(spark, folder))


def parse_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The four date cells of each line as timestamps (serials, ISO or day-first text)."""
    return ops.parse_order_dates(po_lines(spark, folder))


def order_line_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Per line: spend and quantities with defaults, open value, fill rate, order month and year."""
    return ops.order_line_measures(po_lines(spark, folder))


def delivery_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per line: open, overdue and at-risk flags on the report date, and whole days late."""
    return ops.delivery_status(po_lines(spark, folder))


def attach_supplier_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per line: supplier group description from the group lookup ('Sem grupo' if none)."""
    lines = po_lines(spark, folder).select("line_id", "supplier_group")
    return ops.attach_supplier_groups(lines, read_table(spark, folder, "supplier_groups")).select(
        "line_id", "supplier_group")


def attach_payment_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Per line: payment term description and maturity days from the term lookup."""
    lines = po_lines(spark, folder).select("line_id", "payment_terms")
    return ops.attach_payment_terms(lines, read_table(spark, folder, "payment_terms")).select(
        "line_id", "term_description", "maturity_days")


def filter_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared lines of the standard selection (order years 2025-2026, EUR or USD)."""
    return filter_facets(prepared_lines(spark, folder, ("line_id", "spend", *STANDARD_ORDER_SELECTION)), STANDARD_ORDER_SELECTION).select(
        "line_id", "order_year", "currency", "spend")


def order_facets(spark: SparkSession, folder: str) -> DataFrame:
    """Selectable values of each order facet, with their display position."""
    return facet_values(prepared_lines(spark, folder, ORDER_FACETS), ORDER_FACETS, numeric=("order_year",))


def spend_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row of headline purchasing figures over all prepared lines."""
    return reports.spend_summary(prepared_lines(spark, folder, SUMMARY))


def spend_summary_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The headline figures with approximate distinct counts."""
    return reports.spend_summary_approx(prepared_lines(spark, folder, SUMMARY))


def spend_summary_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """The headline figures per order year (undated lines as the NULL year)."""
    return reports.spend_summary_by_year(prepared_lines(spark, folder, (*SUMMARY, "order_year")))


def monthly_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per order month."""
    return reports.monthly_spend(prepared_lines(spark, folder, ("order_month", "spend")))


def backlog_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Open value of open lines in the six aging buckets."""
    return reports.backlog_aging(prepared_lines(spark, folder, ("is_open", "days_late", "open_value")))


def supplier_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per supplier group and supplier: spend, orders, lines, backlog, mean maturity and fill rate."""
    return reports.supplier_scorecard(prepared_lines(spark, folder, SCORECARD))


def supplier_scorecard_report(spark: SparkSession, folder: str) -> DataFrame:
    """The supplier scorecard with money and counts as Brazilian report text."""
    return reports.supplier_scorecard_report(prepared_lines(spark, folder, SCORECARD))


def buyer_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per buyer: spend, orders, lines, suppliers, fill rate, mean maturity and backlog."""
    return reports.buyer_scorecard(prepared_lines(spark, folder, BUYERS))


def payment_days_by_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Spend-weighted payment days per supplier over lines with known terms."""
    return reports.payment_days_by_supplier(prepared_lines(spark, folder, ("maturity_days", "supplier_name", "spend", "order_no")))


def payment_days_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Spend-weighted payment days per supplier group over lines with known terms."""
    return reports.payment_days_by_group(prepared_lines(spark, folder, ("maturity_days", "supplier_group", "spend")))


def follow_up_list(spark: SparkSession, folder: str) -> DataFrame:
    """Open lines ranked for chasing: overdue first, most days late, largest open value."""
    return reports.follow_up_list(prepared_lines(spark, folder, (*reports.FOLLOW_UP_COLUMNS, "is_open", "is_overdue")))


def abc_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """ABC classes of suppliers by cumulative share of spend."""
    return reports.abc_suppliers(prepared_lines(spark, folder, SUPPLIER_ABC))


def abc_items(spark: SparkSession, folder: str) -> DataFrame:
    """ABC classes of items (part number and name), with mean unit price."""
    return reports.abc_items(prepared_lines(spark, folder, ITEM_ABC))


def abc_report(spark: SparkSession, folder: str) -> DataFrame:
    """Both ABC tables as Brazilian report text, with shares in percent."""
    return reports.abc_report(abc_suppliers(spark, folder), abc_items(spark, folder))


def pareto_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty largest suppliers with cumulative share in percent."""
    return reports.pareto_suppliers(prepared_lines(spark, folder, SUPPLIER_ABC))


def pareto_items(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty largest items with cumulative share in percent."""
    return reports.pareto_items(prepared_lines(spark, folder, ITEM_ABC))


def top_groups_overview(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve supplier groups with the largest spend."""
    return reports.top_groups_overview(prepared_lines(spark, folder, ("supplier_group", "spend")))


def top_groups_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen supplier groups with the largest spend, from the supplier scorecard."""
    return reports.top_groups_scorecard(prepared_lines(spark, folder, SCORECARD))


def top_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen buyers with the largest spend."""
    return reports.top_buyers(prepared_lines(spark, folder, ("buyer", "spend", "order_no")))


def top_backlog_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen suppliers with the largest open value."""
    return reports.top_backlog_suppliers(prepared_lines(spark, folder, ("is_open", "supplier_name", "open_value")))


def top_overdue_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen suppliers with the largest overdue value, with mean days late."""
    return reports.top_overdue_suppliers(prepared_lines(spark, folder, ("is_overdue", "supplier_name", "open_value", "days_late")))


def supplier_360(spark: SparkSession, folder: str) -> DataFrame:
    """One row per supplier: class, payment days, backlog, overdue exposure, delivery performance."""
    return reports.supplier_360(prepared_lines(spark, folder, SUPPLIER_VIEW))


def part_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per part: last, mean, lowest and highest unit price over dated lines."""
    return prices.part_price_stats(prepared_lines(spark, folder, PRICES))


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per part: change between its two most recent distinct dated prices."""
    return prices.price_changes(prepared_lines(spark, folder, PRICES))


def price_risers(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty parts whose latest price rose most."""
    return prices.price_risers(prepared_lines(spark, folder, PRICES))


def price_fallers(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty parts whose latest price fell most."""
    return prices.price_fallers(prepared_lines(spark, folder, PRICES))


def radar_price_movers(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen strongest rises and falls of latest part prices."""
    return prices.radar_price_movers(prepared_lines(spark, folder, PRICES))


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every dated price of every part, numbered in time order within the part."""
    return prices.price_history(prepared_lines(spark, folder, PRICES))


def price_history_by_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Every dated price with the change from the same supplier's previous price of the part."""
    return prices.price_history_by_supplier(prepared_lines(spark, folder, PRICES))


def part_price_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Per part: price statistics joined with its latest price change."""
    return prices.part_price_overview(prepared_lines(spark, folder, PRICES))


def supplier_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier names that fold to one matching key under several spellings, with line counts."""
    names = (
        po_lines(spark, folder).filter(F.col("supplier_name").isNotNull())
        .groupBy("supplier_name").agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("supplier_key", normalize_key(F.col("supplier_name")))
    )
    keys = names.groupBy("supplier_key").agg(F.count(F.lit(1)).alias("spellings")).filter(F.col("spellings") > 1)
    return names.join(keys, "supplier_key").select("supplier_key", "supplier_name", "lines", "spellings")


def current_positions(spark: SparkSession, folder: str, columns: tuple[str, ...], raw: tuple[str, ...]) -> DataFrame:
    """``columns`` of the prepared lines, for the latest line of each position; ``raw`` names the
    extract's columns they are made of."""
    return ops.prepare_order_lines(
        positions.latest_positions(po_lines(spark, folder), raw), read_table(spark, folder, "supplier_groups"),
        read_table(spark, folder, "payment_terms"), columns=columns)


def current_order_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Every order position once, in its latest state over all extracts."""
    return current_positions(spark, folder, positions.CURRENT_COLUMNS, tuple(PO_LINES_SCHEMA.names))


def supplier_otif(spark: SparkSession, folder: str) -> DataFrame:
    """Per supplier: the share of deliveries on time and in full, and the mean delay."""
    dates = ("conf_date", "desired_date", "delivery_date")
    columns = ("supplier_name", *dates, "order_qty", "delivered_qty")
    return positions.supplier_otif(current_positions(spark, folder, columns, columns))


def payment_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Open value per month in which it will fall due, and order currency."""
    return positions.payment_forecast(current_positions(
        spark, folder, ("currency", "conf_date", "desired_date", "maturity_days", "is_open", "open_value"),
        ("currency", "conf_date", "desired_date", "payment_terms", "pos_value", "open_qty", "order_qty")))


def cheapest_supplier_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Per part and year: what buying all from the cheapest supplier would have saved."""
    return positions.cheapest_supplier_savings(current_positions(
        spark, folder, ("part_no", "supplier_name", "order_year", "price_hc", "order_qty"),
        ("part_no", "supplier_name", "order_date", "price_hc", "order_qty")))
