"""Order positions in their latest state, and the reports that must count no position twice.

The monthly order extracts overlap: a position that is still open appears again, changed or not. Its
newest line is kept by one aggregation over the raw lines, so only the lines kept are parsed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bobina.functions.text import normalize_key
from bobina.operators.order_reports import _ratio
from bobina.operators.orders import DEFAULT_AS_OF, NOT_AVAILABLE, PREPARED_COLUMNS
from bobina.operators.ranking import exact_sum
from bobina.sources.tables import PO_LINES_REQUIRED, PO_LINES_SCHEMA, conform

POSITION = ("order_no", "pos_no")
CURRENT_COLUMNS = (*PREPARED_COLUMNS, "extract_month", "snapshots")
MAX_TERM_DAYS = 3650


def latest_positions(lines: DataFrame, columns: tuple[str, ...] = tuple(PO_LINES_SCHEMA.names)) -> DataFrame:
    """The line of every position (order_no, pos_no) from its newest extract, then with the largest
    line_id, in the raw layout and limited to ``columns``.

    Adds ``extract_month``, the six digits before '.xlsx' at the end of the file name (NULL, and
    oldest, without them), and ``snapshots``, the number of lines the position has.
    """
    lines = conform(lines, PO_LINES_SCHEMA, PO_LINES_REQUIRED)
    month = F.nullif(F.regexp_extract("source_file", r"([0-9]{6})\.xlsx\z", 1), F.lit(""))
    rest = [c for c in columns if c not in (*POSITION, "line_id")]
    newest = F.max(F.struct(month.alias("extract_month"), "line_id", *rest))
    return lines.groupBy(*POSITION).agg(newest.alias("newest"), F.count(F.lit(1)).alias("snapshots")).select(
        *POSITION, "newest.*", "snapshots")


def supplier_otif(current: DataFrame) -> DataFrame:
    """Per supplier: deliveries on time, in full, both, and the mean delay in days.

    A delivery is measured by calendar day against the confirmed date, or the desired one where none
    was confirmed; positions without delivery or promised date don't count.
    """
    promised = F.to_date(F.coalesce("conf_date", "desired_date"))
    delivered = current.select("supplier_name", promised.alias("promised"), F.to_date("delivery_date").alias("day"),
                               (F.col("delivered_qty") >= F.col("order_qty")).alias("full")).filter("promised is not null and day is not null")
    on_time = F.col("day") <= F.col("promised")
    both = F.count_if(on_time & F.col("full"))
    return delivered.groupBy("supplier_name").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_if(on_time).alias("on_time"), F.count_if("full").alias("in_full"),
        both.alias("otif"), (both / F.count(F.lit(1)) * 100).alias("otif_pct"),
        F.avg(F.date_diff("day", "promised")).alias("avg_delay_days"))


def payment_forecast(current: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Open value per month in which it falls due, and order currency.

    A position is expected on its confirmed (else desired) day, but not before ``as_of``, and is due
    its term's days later. Without such a day, or with unknown terms, it counts for the NULL month.
    """
    expected = F.greatest(F.to_date(F.coalesce("conf_date", "desired_date")), F.lit(as_of.date()))
    days = F.when(F.col("maturity_days").between(0, MAX_TERM_DAYS), F.floor("maturity_days").cast("int"))
    has_day = F.coalesce("conf_date", "desired_date").isNotNull()
    due = F.when(has_day, F.date_add(expected, days))
    return current.filter("is_open").groupBy(F.date_format(due, "yyyy-MM").alias("due_month"), "currency").agg(
        F.count(F.lit(1)).alias("positions"), exact_sum(F.col("open_value")).alias("amount"))


def cheapest_supplier_savings(current: DataFrame) -> DataFrame:
    """Per part and order year with at least two suppliers: what was paid, and what would have been
    saved at the mean price of the cheapest supplier.

    Suppliers are told apart by matching key. Amounts are added up per spelling first, so names are
    folded once for each spelling, part and year.
    """
    known = current.filter(
        F.col("order_year").isNotNull() & (F.col("price_hc") > 0) & (F.col("order_qty") > 0)
        & (F.col("part_no") != NOT_AVAILABLE) & (F.col("supplier_name") != NOT_AVAILABLE))
    sums = [exact_sum(F.col(c)).alias(c) for c in ("paid", "qty")]
    by_name = known.select("part_no", "order_year", "supplier_name", (F.col("price_hc") * F.col("order_qty")).alias("paid"),
                           F.col("order_qty").alias("qty")).groupBy("part_no", "order_year", "supplier_name").agg(*sums)
    by_supplier = by_name.groupBy("part_no", "order_year", normalize_key(F.col("supplier_name")).alias("supplier")).agg(*sums)
    price = F.col("paid") / F.col("qty")
    best = F.min(F.struct(F.round(price, 6).alias("rounded"), "supplier", price.alias("price")))
    totals = by_supplier.groupBy("part_no", "order_year").agg(F.count(F.lit(1)).alias("suppliers"), best.alias("best"), *sums)
    saving = F.col("paid") - F.col("best.price") * F.col("qty")
    return totals.filter("suppliers > 1").select(
        "part_no", "order_year", "suppliers", F.col("best.supplier").alias("best_supplier"), F.col("best.price").alias("best_price"),
        "qty", "paid", saving.alias("saving"), _ratio(saving * 100, F.col("paid")).alias("saving_pct"))
