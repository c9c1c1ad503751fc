"""One supplier list from the names and codes of order lines, receipts and quotes.

Receipt labels may carry a code beside the name. Names that share a code are one supplier, also through
a chain of names and codes. Every source is reduced to its distinct labels before anything is matched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bobina.functions.labels import supplier_code, supplier_name
from bobina.functions.numbers import coerce_number
from bobina.functions.text import normalize_key, strip_ws
from bobina.operators.ranking import exact_sum
from bobina.operators.receipts import keep_receipts
from bobina.session import temporary_table
from bobina.sources.tables import PO_LINES_SCHEMA, RECEIPTS_REQUIRED, RECEIPTS_SCHEMA, conform

CODED = "^[0-9]{6} [/-] "
FIGURES = {"order_lines": "bigint", "spend": "double", "received_kg": "double", "received_eur": "double", "offers": "bigint"}


def name_key(name: Column) -> Column:
    """The matching key of a supplier name; NULL if nothing is left of it."""
    return F.nullif(strip_ws(normalize_key(name)), F.lit(""))


def with_label_parts(rows: DataFrame) -> DataFrame:
    """Add ``code`` and ``name`` of the receipt label ``supplier_name``; labels without a code are names as a whole."""
    coded = strip_ws(F.col("supplier_name")).rlike(CODED)
    return rows.withColumns({"code": F.when(coded, supplier_code(F.col("supplier_name"))),
                             "name": name_key(F.when(coded, supplier_name(F.col("supplier_name"))).otherwise(F.col("supplier_name")))})


def order_totals(lines: DataFrame) -> DataFrame:
    """Lines and spend per supplier name of the order lines."""
    spend = F.coalesce(coerce_number(F.col("pos_value")), F.lit(0.0))
    labels = conform(lines, PO_LINES_SCHEMA).groupBy("supplier_name").agg(F.count("*").alias("order_lines"), exact_sum(spend).alias("spend"))
    return labels.select(F.lit(None).cast("string").alias("code"), name_key(F.col("supplier_name")).alias("name"), "order_lines", "spend")


def receipt_totals(receipts: DataFrame) -> DataFrame:
    """Kilograms and value of the valid receipts per label; labels of other receipts have none."""
    raw = conform(receipts, RECEIPTS_SCHEMA, RECEIPTS_REQUIRED)
    every = raw.groupBy("supplier_name").agg(F.lit(None).cast("double").alias("received_kg"), F.lit(None).cast("double").alias("received_eur"))
    kept = keep_receipts(raw.withColumn("label", F.col("supplier_name")), ("label",)).groupBy(F.col("label").alias("supplier_name")).agg(
        exact_sum(F.col("quantity_kg")).alias("received_kg"), exact_sum(F.col("value_eur")).alias("received_eur"))
    return with_label_parts(every.unionByName(kept)).select("code", "name", "received_kg", "received_eur")


def offer_totals(offers: DataFrame) -> DataFrame:
    """Cleaned quote offers per supplier name."""
    labels = offers.groupBy("supplier").agg(F.count("*").alias("offers"))
    return labels.select(F.lit(None).cast("string").alias("code"), name_key(F.col("supplier")).alias("name"), "offers")


def supplier_labels(lines: DataFrame, receipts: DataFrame, offers: DataFrame) -> DataFrame:
    """Every label with its ``code``, ``name`` and figures, from all three sources."""
    parts = order_totals(lines), receipt_totals(receipts), offer_totals(offers)
    every = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return every.groupBy("code", "name").agg(*[
        (exact_sum(F.col(c)) if kind == "double" else F.sum(c)).alias(c) for c, kind in FIGURES.items()])


def supplier_map(labels: DataFrame) -> DataFrame:
    """The supplier that every name and code belongs to: (kind 'name' or 'code', value, supplier).

    A supplier is called by its smallest name. Each step gives a name the smallest supplier found under
    its codes, and then that supplier's own, so long chains take few steps. A code that never comes with
    a name belongs to no supplier.
    """
    spark = labels.sparkSession

    def written(df: DataFrame) -> DataFrame:
        path = temporary_table(spark, "suppliers")
        df.write.parquet(path)
        return spark.read.parquet(path)

    pairs = written(labels.where("name is not null").select("code", "name").distinct())
    links = pairs.where("code is not null")
    found = written(pairs.select("name").distinct().withColumn("supplier", F.col("name")))
    while True:
        of_code = links.join(found, "name").groupBy("code").agg(F.min("supplier").alias("near"))
        of_name = links.join(of_code, "code").groupBy("name").agg(F.min("near").alias("near"))
        step = found.join(of_name, "name", "left").select("name", F.col("supplier").alias("old"), F.least("supplier", "near").alias("via"))
        beyond = found.select(F.col("name").alias("via"), F.col("supplier").alias("beyond"))
        new = written(step.join(beyond, "via").select("name", "old", F.least("via", "beyond").alias("supplier")))
        found = new.select("name", "supplier")
        if new.where("old <> supplier").isEmpty():
            break
    codes = links.join(found, "name").groupBy("code").agg(F.min("supplier").alias("supplier"))
    return found.select(F.lit("name").alias("kind"), F.col("name").alias("value"), "supplier").unionByName(
        codes.select(F.lit("code").alias("kind"), F.col("code").alias("value"), "supplier"))


def supplier_master(labels: DataFrame, members: DataFrame) -> DataFrame:
    """One row per supplier: how many names and codes it has, and what was ordered from, received from and
    offered by it. ``members`` is the written :func:`supplier_map`."""
    keyed = labels.withColumns({"kind": F.when(F.col("code").isNotNull(), "code").otherwise("name"), "value": F.coalesce("code", "name")})
    figures = keyed.join(members, ["kind", "value"]).select("supplier", *FIGURES)
    known = members.select("supplier", *[(F.col("kind") == kind).cast("bigint").alias(f"{kind}s") for kind in ("name", "code")])
    total = lambda c, kind: F.coalesce(exact_sum(F.col(c)) if kind == "double" else F.sum(c), F.lit(0).cast(kind)).alias(c)
    return known.unionByName(figures, allowMissingColumns=True).groupBy("supplier").agg(
        *[total(c, kind) for c, kind in {"names": "bigint", "codes": "bigint", **FIGURES}.items()])
