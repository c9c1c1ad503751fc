"""Part price intelligence: price statistics, latest price changes, movers and price history.

All work is keyed by part number. The latest two distinct prices of a part come from a
``row_number() <= 2`` window, which Spark runs as a partial ``WindowGroupLimit`` before the shuffle:
a part with millions of lines sends at most two rows per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bobina.operators.ranking import ranked, top_n

CHANGE_COLUMNS = (
    "part_no", "part_name", "supplier_name", "prev_date", "prev_price", "last_date", "last_price",
    "change_pct", "change_brl",
)


def dated_prices(prepared: DataFrame) -> DataFrame:
    """Lines that have both an order date and a unit price in BRL."""
    return prepared.filter(F.col("order_date").isNotNull() & F.col("price_hc").isNotNull())


def part_price_stats(prepared: DataFrame) -> DataFrame:
    """Per part: last (latest order date, then largest line id), mean, lowest and highest price."""
    return dated_prices(prepared).groupBy("part_no").agg(
        F.max(F.struct("order_date", "line_id", "price_hc")).getField("price_hc").alias("last_price"),
        F.avg("price_hc").alias("avg_price"),
        F.min("price_hc").alias("min_price"),
        F.max("price_hc").alias("max_price"),
        F.count(F.lit(1)).alias("price_points"),
    )


def price_changes(prepared: DataFrame) -> DataFrame:
    """Per part, across suppliers: the change between its two most recent distinct dated prices.

    Of lines sharing (order date, price) only the largest line id counts; parts with a single such
    line, or whose previous price is 0, give no row.
    """
    kept = (
        dated_prices(prepared)
        .groupBy("part_no", "order_date", "price_hc")
        .agg(F.max(F.struct("line_id", "part_name", "supplier_name")).alias("k"))
        .select("part_no", "order_date", "price_hc", "k.*")
    )
    latest = Window.partitionBy("part_no").orderBy(F.col("order_date").desc(), F.col("line_id").desc())
    last_two = kept.withColumn("_n", F.row_number().over(latest)).filter(F.col("_n") <= 2)
    point = F.struct("order_date", "price_hc", "part_name", "supplier_name")
    pairs = last_two.groupBy("part_no").agg(
        F.max(F.when(F.col("_n") == 1, point)).alias("last"),
        F.max(F.when(F.col("_n") == 2, point)).alias("prev"),
    )
    valid = pairs.filter(F.col("prev").isNotNull() & (F.col("prev.price_hc") != 0))
    return valid.select(
        "part_no",
        F.col("last.part_name").alias("part_name"),
        F.col("last.supplier_name").alias("supplier_name"),
        F.col("prev.order_date").alias("prev_date"),
        F.col("prev.price_hc").alias("prev_price"),
        F.col("last.order_date").alias("last_date"),
        F.col("last.price_hc").alias("last_price"),
        (F.col("last.price_hc") / F.col("prev.price_hc") - 1).alias("change_pct"),
        (F.col("last.price_hc") - F.col("prev.price_hc")).alias("change_brl"),
    )


MOVER_COLUMNS = ("part_no", "part_name", "supplier_name", "prev_price", "last_price", "change_pct", "change_brl")


def price_movers(changes: DataFrame, n: int, rising: bool) -> DataFrame:
    """The ``n`` largest (``rising``) or smallest relative changes, ties by part number; no sign
    filter, so both lists can hold any part."""
    pct = F.col("change_pct").desc() if rising else F.col("change_pct").asc()
    return (
        top_n(changes, n, [pct, F.col("part_no").asc()])
        .select(*MOVER_COLUMNS, F.col("rank").cast("int").alias("rank"))
    )


def price_risers(prepared: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` parts whose latest price rose most in relative terms."""
    return price_movers(price_changes(prepared), n, rising=True)


def price_fallers(prepared: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` parts whose latest price fell most in relative terms."""
    return price_movers(price_changes(prepared), n, rising=False)


def radar_price_movers(prepared: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` strongest rises and ``n`` strongest falls side by side, as (direction, rank)."""
    changes = price_changes(prepared)
    cols = ("rank", "part_no", "change_pct", "change_brl")
    up = price_movers(changes, n, rising=True).select(F.lit("up").alias("direction"), *cols)
    down = price_movers(changes, n, rising=False).select(F.lit("down").alias("direction"), *cols)
    return up.unionByName(down)


def price_history(prepared: DataFrame) -> DataFrame:
    """Every dated price with its supplier, numbered in time order within its part."""
    lines = dated_prices(prepared).select("line_id", "part_no", "order_date", "price_hc", "supplier_name")
    r = ranked(lines, order=[F.col("order_date").asc(), F.col("line_id").asc()],
               partition_by=["part_no"], rank_col="seq")
    return r.select("line_id", "part_no", "order_date", "price_hc", "supplier_name", "seq")


def price_history_by_supplier(prepared: DataFrame) -> DataFrame:
    """Every dated price, numbered in time order within its part and supplier, with the supplier's
    price before it and the change since (no ratio to a price of 0)."""
    columns = ("line_id", "part_no", "supplier_name", "order_date", "price_hc")
    r = ranked(dated_prices(prepared).select(*columns), order=[F.col("order_date"), F.col("line_id")],
               partition_by=["part_no", "supplier_name"], rank_col="seq",
               previous={"prev_date": "order_date", "prev_price": "price_hc"})
    price, before = F.col("price_hc"), F.col("prev_price")
    return r.select(*columns, "seq", "prev_date", "prev_price", (price - before).alias("change_brl"),
                    F.when(before != 0, price / before - 1).alias("change_pct"))


def part_price_overview(prepared: DataFrame) -> DataFrame:
    """Price statistics of every part joined with its latest price change (NULL when none)."""
    stats = part_price_stats(prepared)
    changes = price_changes(prepared).select("part_no", "prev_price", "change_pct", "change_brl")
    return stats.join(changes, on="part_no", how="left").select(
        "part_no", "last_price", "avg_price", "min_price", "max_price", "price_points",
        "prev_price", "change_pct", "change_brl",
    )
