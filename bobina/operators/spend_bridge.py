"""Change in spend from one year to the next, explained by price, by volume and by parts that came or went.

Every total of a part and year counts twice: as that year's, and as the year before for the next one.
One aggregation over both then lines up the two years, without a join of the table with itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bobina.operators.ranking import exact_sum

EFFECTS = ("price_effect", "volume_effect", "other_effect")


def part_years(prepared: DataFrame) -> DataFrame:
    """Spend and ordered quantity per part and order year."""
    return prepared.filter(F.col("order_year").isNotNull()).groupBy("part_no", "order_year").agg(
        exact_sum(F.col("spend")).alias("spend"), exact_sum(F.col("order_qty")).alias("qty"))


def spend_bridge(totals: DataFrame) -> DataFrame:
    """Per part and year (after the first, up to the last of all): both years' spend and quantity and
    the unrounded effects, which add up to the change in spend. ``totals`` comes from :func:`part_years`.
    """
    span = totals.agg(F.min("order_year").alias("first"), F.max("order_year").alias("last"))
    now = F.struct(F.col("order_year").alias("year"), F.lit(False).alias("before"))
    then = F.struct((F.col("order_year") + 1).alias("year"), F.lit(True).alias("before"))
    both = totals.select("part_no", "spend", "qty", F.explode(F.array(now, then)).alias("as")).select(
        "part_no", F.col("as.year").alias("order_year"), "as.before", "spend", "qty")
    value = lambda c, before: F.coalesce(F.max(F.when(F.col("before") == before, F.col(c))), F.lit(0.0))
    aligned = both.groupBy("part_no", "order_year").agg(
        value("spend", True).alias("prev_spend"), value("spend", False).alias("spend"),
        value("qty", True).alias("prev_qty"), value("qty", False).alias("qty"))
    aligned = aligned.join(F.broadcast(span), (F.col("order_year") > F.col("first")) & (F.col("order_year") <= F.col("last"))).drop("first", "last")
    compared = (F.col("qty") > 0) & (F.col("prev_qty") > 0)
    old_price = F.col("prev_spend") / F.col("prev_qty")
    zero = F.lit(0.0)
    return aligned.select(
        "*", F.when(compared, (F.col("spend") / F.col("qty") - old_price) * F.col("qty")).otherwise(zero).alias("price_effect"),
        F.when(compared, (F.col("qty") - F.col("prev_qty")) * old_price).otherwise(zero).alias("volume_effect"),
        F.when(compared, zero).otherwise(F.col("spend") - F.col("prev_spend")).alias("other_effect"))


def year_effects(bridge: DataFrame) -> DataFrame:
    """Each year's spend, the year before's, and the totals of the three effects."""
    return bridge.groupBy("order_year").agg(*[exact_sum(F.col(c)).alias(c) for c in ("prev_spend", "spend", *EFFECTS)])
