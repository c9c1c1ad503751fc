"""Reports over the prepared order-line fact: spend, backlog, scorecards, ABC and top lists.

Every report is a hash aggregate with partial (map-side) aggregation, so a supplier holding a third
of all lines costs one pre-aggregated row per map task, not a third of the data in one task. Money
sums are exact decimals (:func:`~bobina.operators.ranking.exact_sum`), so results do not depend on
row order. Full rankings use :func:`~bobina.operators.ranking.ranked`; top lists use a partial
``WindowGroupLimit``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bobina.functions.formats import br_number, br_percent, brl
from bobina.operators.ranking import abc_classes, exact_sum, ranked, top_n

HOME_COUNTRY = "BRA"
# Aging buckets of open value by whole days late: (label, order, lowest day, highest day).
AGING_BUCKETS = (
    ("Em dia", 1, 0, 0),
    ("1-7", 2, 1, 7),
    ("8-15", 3, 8, 15),
    ("16-30", 4, 16, 30),
    ("31-60", 5, 31, 60),
    (">60", 6, 61, None),
)


def _ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when the denominator is zero or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _summary_aggs(approx: bool = False) -> list[Column]:
    spend = F.col("spend")
    total = F.coalesce(exact_sum(spend), F.lit(0))
    distinct = (lambda c: F.approx_count_distinct(c, 0.01)) if approx else F.count_distinct
    open_rows = F.col("is_open")
    overdue_rows = F.col("is_overdue")
    imported = F.col("supplier_country") != HOME_COUNTRY
    weighted_days = F.coalesce(exact_sum(spend * F.coalesce(F.col("maturity_days"), F.lit(0.0))), F.lit(0))
    return [
        total.cast("double").alias("total_spend"),
        F.coalesce(exact_sum(F.when(open_rows, F.col("open_value"))), F.lit(0)).cast("double").alias("open_value"),
        F.coalesce(exact_sum(F.when(overdue_rows, F.col("open_value"))), F.lit(0)).cast("double").alias("overdue_value"),
        F.count_if(open_rows).alias("open_lines"),
        F.count_if(overdue_rows).alias("overdue_lines"),
        distinct("order_no").cast("bigint").alias("orders"),
        distinct("supplier_name").cast("bigint").alias("suppliers"),
        distinct("part_no").cast("bigint").alias("parts"),
        _ratio(exact_sum(F.col("delivered_qty")), exact_sum(F.col("order_qty"))).alias("fill_rate"),
        _ratio(weighted_days, total).alias("pmp"),
        _ratio(F.coalesce(exact_sum(F.when(imported, spend)), F.lit(0)), total).alias("import_share"),
    ]


def spend_summary(prepared: DataFrame) -> DataFrame:
    """Headline figures in one row: spend, open and overdue backlog, counts, fill rate, spend-weighted
    payment days (unknown terms as 0 days) and the share of spend bought abroad."""
    return prepared.agg(*_summary_aggs())


def spend_summary_approx(prepared: DataFrame) -> DataFrame:
    """:func:`spend_summary` with HyperLogLog distinct counts (about 1% error) for quick refreshes."""
    return prepared.agg(*_summary_aggs(approx=True))


def spend_summary_by_year(prepared: DataFrame) -> DataFrame:
    """:func:`spend_summary` per order year; lines without an order date form the NULL year."""
    return prepared.groupBy("order_year").agg(*_summary_aggs())


def monthly_spend(prepared: DataFrame) -> DataFrame:
    """Spend per order month ('yyyy-MM'); undated lines are left out and gaps are not filled."""
    return (
        prepared.filter(F.col("order_month").isNotNull())
        .groupBy("order_month")
        .agg(exact_sum(F.col("spend")).alias("spend"))
    )


def aging_bucket(days_late: Column) -> Column:
    """Bucket label of a days-late count; the last bucket is unbounded."""
    expr = None
    for label, _, low, high in AGING_BUCKETS:
        cond = days_late >= low if high is None else (days_late >= low) & (days_late <= high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def backlog_aging(prepared: DataFrame) -> DataFrame:
    """Open value of open lines in the six aging buckets; always six rows, 0 for empty buckets."""
    bucket = aging_bucket(F.col("days_late"))
    sums = prepared.filter(F.col("is_open")).agg(*[
        F.coalesce(exact_sum(F.when(bucket == label, F.col("open_value"))), F.lit(0))
        .cast("double").alias(f"b{order}")
        for label, order, _, _ in AGING_BUCKETS
    ])
    stack_args = ", ".join(f"'{label}', {order}, b{order}" for label, order, _, _ in AGING_BUCKETS)
    return sums.selectExpr(
        f"stack({len(AGING_BUCKETS)}, {stack_args}) as (bucket, bucket_order, open_value)"
    ).withColumn("bucket_order", F.col("bucket_order").cast("int"))


def _scorecard(prepared: DataFrame) -> DataFrame:
    return prepared.groupBy("supplier_group", "supplier_name").agg(
        exact_sum(F.col("spend")).alias("spend_exact"),
        F.count_distinct("order_no").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        exact_sum(F.col("open_value")).alias("open_value"),
        F.avg("maturity_days").alias("maturity_days"),
        F.avg("fill_rate").alias("fill_rate"),
    )


def supplier_scorecard(prepared: DataFrame) -> DataFrame:
    """Per supplier group and supplier spelling: spend, orders, lines, backlog, plain mean maturity
    days (also as ``pmp``) and mean line fill rate."""
    return _scorecard(prepared).select(
        "supplier_group", "supplier_name", F.col("spend_exact").cast("double").alias("spend"),
        "orders", "lines", "open_value", "maturity_days", F.col("maturity_days").alias("pmp"),
        "fill_rate",
    )


def supplier_scorecard_report(prepared: DataFrame) -> DataFrame:
    """The supplier scorecard with money as 'R$ 1.234' and counts as '1.234' text."""
    s = supplier_scorecard(prepared)
    return s.select(
        "supplier_group", "supplier_name",
        brl(F.col("spend")).alias("spend_text"),
        F.when(F.col("orders").isNull(), F.lit("-")).otherwise(br_number(F.col("orders"), 0)).alias("orders_text"),
        F.when(F.col("lines").isNull(), F.lit("-")).otherwise(br_number(F.col("lines"), 0)).alias("lines_text"),
        brl(F.col("open_value")).alias("open_value_text"),
        "maturity_days", "pmp", "fill_rate",
    )


def buyer_scorecard(prepared: DataFrame) -> DataFrame:
    """Per buyer: spend, orders, lines, distinct suppliers, mean line fill rate, plain mean maturity
    days and backlog."""
    return prepared.groupBy("buyer").agg(
        exact_sum(F.col("spend")).alias("spend"),
        F.count_distinct("order_no").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("supplier_name").alias("suppliers"),
        F.avg("fill_rate").alias("fill_rate"),
        F.avg("maturity_days").alias("pmp"),
        exact_sum(F.col("open_value")).alias("backlog"),
    )


def _weighted_days(prepared: DataFrame, by: str, with_orders: bool) -> DataFrame:
    known = prepared.filter(F.col("maturity_days").isNotNull())
    spend = exact_sum(F.col("spend"))
    weighted = exact_sum(F.col("spend") * F.col("maturity_days"))
    aggs = [spend.cast("double").alias("spend"), _ratio(weighted, spend).alias("pmp")]
    if with_orders:
        aggs.append(F.count_distinct("order_no").alias("orders"))
    return known.groupBy(by).agg(*aggs)


def payment_days_by_supplier(prepared: DataFrame) -> DataFrame:
    """Spend-weighted payment days per supplier over lines with known maturity days."""
    return _weighted_days(prepared, "supplier_name", with_orders=True)


def payment_days_by_group(prepared: DataFrame) -> DataFrame:
    """Spend-weighted payment days per supplier group over lines with known maturity days."""
    return _weighted_days(prepared, "supplier_group", with_orders=False)


FOLLOW_UP_COLUMNS = (
    "line_id", "order_no", "pos_no", "supplier_name", "part_no", "part_name", "buyer",
    "desired_date", "conf_date", "delivery_date", "order_qty", "delivered_qty", "open_qty",
    "open_value", "days_late",
)


def follow_up_list(prepared: DataFrame) -> DataFrame:
    """Open lines to chase, ranked overdue first, then most days late, then largest open value."""
    open_lines = prepared.filter(F.col("is_open")).select(*FOLLOW_UP_COLUMNS, "is_overdue")
    r = ranked(open_lines, order=[
        F.col("is_overdue").desc(), F.col("days_late").desc(), F.col("open_value").desc(),
        F.col("line_id").asc(),
    ])
    return r.select(*FOLLOW_UP_COLUMNS, "rank")


def _abc(prepared: DataFrame, keys: Sequence[str], extra: Mapping[str, Column] | None = None, first: int | None = None) -> DataFrame:
    totals = prepared.groupBy(*keys).agg(
        exact_sum(F.col("spend")).alias("spend_exact"),
        F.count_distinct("order_no").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        *[expr.alias(name) for name, expr in (extra or {}).items()],
    )
    return abc_classes(totals, [F.col(k).asc() for k in keys], first=first).withColumn(
        "spend", F.col("spend_exact").cast("double"))


def abc_suppliers(prepared: DataFrame) -> DataFrame:
    """ABC classes of suppliers by cumulative share of spend: A up to 80%, B up to 95%, C the rest."""
    return _abc(prepared, ["supplier_name"]).select(
        "supplier_name", "spend", "orders", "lines", "share", "cum_share", "abc", "rank")


def abc_items(prepared: DataFrame) -> DataFrame:
    """ABC classes of items (part number and name), with their plain mean unit price."""
    return _abc(prepared, ["part_no", "part_name"], {"avg_price": F.avg("price_hc")}).select(
        "part_no", "part_name", "spend", "orders", "lines", "avg_price", "share", "cum_share",
        "abc", "rank")


def abc_report(suppliers: DataFrame, items: DataFrame) -> DataFrame:
    """The ABC tables of suppliers and items as report text, one after the other; ``avg_price`` stays a number."""
    def text(table: DataFrame, report: str) -> DataFrame:
        own = [F.col(c) if c in table.columns else F.lit(None).cast(kind).alias(c)
               for c, kind in (("supplier_name", "string"), ("part_no", "string"), ("part_name", "string"), ("avg_price", "double"))]
        return table.select(
            F.lit(report).alias("report"), "rank", *own[:3], brl(F.col("spend")).alias("spend_text"),
            br_number(F.col("orders"), 0).alias("orders_text"), br_number(F.col("lines"), 0).alias("lines_text"),
            br_percent(F.col("share")).alias("share_text"), br_percent(F.col("cum_share")).alias("cum_share_text"), "abc", own[3])

    return text(suppliers, "suppliers").unionByName(text(items, "items"))


def pareto_suppliers(prepared: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` largest suppliers with cumulative share of the total spend in percent."""
    return _abc(prepared, ["supplier_name"], first=n).select(
        "supplier_name", "spend", (F.col("cum_share") * 100).alias("cum_pct"), "abc", "rank")


def pareto_items(prepared: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` largest items with cumulative share of the total spend in percent."""
    return _abc(prepared, ["part_no", "part_name"], first=n).select(
        "part_no", "part_name", "spend", (F.col("cum_share") * 100).alias("cum_pct"), "abc", "rank")


def _top(df: DataFrame, value: str, key: str, n: int) -> DataFrame:
    return top_n(df, n, [F.col(value).desc(), F.col(key).asc()]).withColumn("rank", F.col("rank").cast("int"))


def top_groups_overview(prepared: DataFrame, n: int = 12) -> DataFrame:
    """The ``n`` supplier groups with the largest spend."""
    g = prepared.groupBy("supplier_group").agg(exact_sum(F.col("spend")).alias("spend_exact"))
    return _top(g, "spend_exact", "supplier_group", n).select(
        "supplier_group", F.col("spend_exact").cast("double").alias("spend"), "rank")


def top_groups_scorecard(prepared: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` supplier groups with the largest spend, re-aggregated from the supplier scorecard."""
    g = _scorecard(prepared).groupBy("supplier_group").agg(exact_sum(F.col("spend_exact")).alias("spend_exact"))
    return _top(g, "spend_exact", "supplier_group", n).select(
        "supplier_group", F.col("spend_exact").cast("double").alias("spend"), "rank")


def top_buyers(prepared: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` buyers with the largest spend, with their distinct orders."""
    b = prepared.groupBy("buyer").agg(
        exact_sum(F.col("spend")).alias("spend_exact"), F.count_distinct("order_no").alias("orders"))
    return _top(b, "spend_exact", "buyer", n).select(
        "buyer", F.col("spend_exact").cast("double").alias("spend"), "orders", "rank")


def top_backlog_suppliers(prepared: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` suppliers with the largest open value of open lines."""
    s = prepared.filter(F.col("is_open")).groupBy("supplier_name").agg(
        exact_sum(F.col("open_value")).alias("open_exact"))
    return _top(s, "open_exact", "supplier_name", n).select(
        "supplier_name", F.col("open_exact").cast("double").alias("open_value"), "rank")


def top_overdue_suppliers(prepared: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` suppliers with the largest overdue open value, with plain mean days late."""
    s = prepared.filter(F.col("is_overdue")).groupBy("supplier_name").agg(
        exact_sum(F.col("open_value")).alias("overdue_exact"),
        F.avg("days_late").alias("avg_days_late"))
    return _top(s, "overdue_exact", "supplier_name", n).select(
        "supplier_name", F.col("overdue_exact").cast("double").alias("overdue_value"),
        "avg_days_late", "rank")


def supplier_360(prepared: DataFrame) -> DataFrame:
    """One row per supplier: spend class and rank, weighted payment days, backlog, overdue exposure
    and delivery performance, from a single aggregation of the fact."""
    known = F.col("maturity_days").isNotNull()
    known_spend = exact_sum(F.when(known, F.col("spend")))
    weighted = exact_sum(F.when(known, F.col("spend") * F.col("maturity_days")))
    totals = prepared.groupBy("supplier_name").agg(
        exact_sum(F.col("spend")).alias("spend_exact"),
        F.count_distinct("order_no").alias("orders"),
        _ratio(weighted, known_spend).alias("pmp"),
        F.coalesce(exact_sum(F.when(F.col("is_open"), F.col("open_value"))), F.lit(0)).cast("double").alias("open_value"),
        F.coalesce(exact_sum(F.when(F.col("is_overdue"), F.col("open_value"))), F.lit(0)).cast("double").alias("overdue_value"),
        F.avg(F.when(F.col("is_overdue"), F.col("days_late"))).alias("avg_days_late"),
        F.avg("fill_rate").alias("fill_rate"),
        F.count_if(F.col("is_risk")).alias("risk_lines"),
    )
    return abc_classes(totals, [F.col("supplier_name").asc()]).select(
        "supplier_name", F.col("spend_exact").cast("double").alias("spend"), "orders", "abc", "rank",
        "pmp", "open_value", "overdue_value", "avg_days_late", "fill_rate", "risk_lines",
    )
