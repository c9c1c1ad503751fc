"""What paper receipts cost against the supplier's latest matching quote.

A quote matches by supplier, by a grammage word ('90g') in the receipt's material text, and by its
paper type within that text; the newest one up to the receipt's month counts. Quotes are first reduced
to the best of each supplier, grammage, paper type and month, each valid until the next such month. The
distinct supplier, material and month combinations look up theirs, and the receipts fetch the result, so
a supplier with very many receipts is spread over its materials and months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bobina.functions.text import normalize_key

EPOCH = "1970-01-01 00:00:00"
CASE = ("supplier_key", "material_key", "month_date")


def quote_timeline(deduped: DataFrame, assumptions: DataFrame) -> DataFrame:
    """The offer that counts for each supplier, grammage word and paper type from the month
    ``valid_from`` until before ``valid_until`` (NULL: still valid).

    Of the offers of a month the newest counts, then the smallest source and row. Offers need a
    supplier, a paper type, a whole grammage, a TCO, a date and their workbook's euro rate.
    """
    rates = assumptions.filter(F.col("eur_brl") > 0).select("source", "eur_brl")
    usable = deduped.filter(
        (F.col("supplier") != "") & (F.col("paper_type") != "") & F.col("tco_kg").isNotNull()
        & F.col("price_updated_at").isNotNull() & (F.col("gsm") == F.floor("gsm"))).join(rates, "source")
    newest_first = F.timestamp_diff("MICROSECOND", F.col("price_updated_at"), F.lit(EPOCH).cast("timestamp_ntz"))
    offer = F.struct(newest_first.alias("newest_first"), "source", "row_idx", F.col("price_updated_at").alias("quoted_at"),
                     (F.col("tco_kg") / F.col("eur_brl")).alias("eur_kg"))
    paper = ("supplier_key", "gsm_word", "paper_type")
    monthly = usable.groupBy(
        F.col("supplier").alias("supplier_key"), F.concat(F.col("gsm").cast("decimal(38,0)").cast("string"), F.lit("g")).alias("gsm_word"),
        "paper_type", F.trunc(F.to_date("price_updated_at"), "month").alias("valid_from")).agg(F.min(offer).alias("offer"))
    following = Window.partitionBy(*paper).orderBy("valid_from")  # one row for each month with offers
    return monthly.withColumn("valid_until", F.lead("valid_from").over(following))


def quoted_vs_paid(clean: DataFrame, timeline: DataFrame) -> DataFrame:
    """Every cleaned receipt with the quote that applied, its price per kg in EUR, and what was paid
    above it in total (negative: less was paid). Without a quote these are NULL."""
    keyed = clean.withColumns({"supplier_key": normalize_key(F.col("supplier")), "material_key": normalize_key(F.col("mat_description"))})
    cases = keyed.select(*CASE).distinct()
    words = F.array_distinct(F.filter(F.split("material_key", " "), lambda w: w.rlike("^-?[0-9]+g$")))
    asked = cases.withColumn("gsm_word", F.explode(words))
    valid = (F.col("month_date") >= F.col("valid_from")) & (F.col("valid_until").isNull() | (F.col("month_date") < F.col("valid_until")))
    asked, lines = asked.alias("a"), timeline.alias("t")
    same = (F.col("a.supplier_key") == F.col("t.supplier_key")) & (F.col("a.gsm_word") == F.col("t.gsm_word"))
    found = asked.join(lines, same & valid & F.contains("material_key", "paper_type")).groupBy(
        *[F.col(f"a.{c}") for c in CASE]).agg(F.min("offer").alias("offer"))
    quoted = F.col("offer.eur_kg")
    return keyed.join(found, list(CASE), "left").select(
        "receipt_id", "supplier", "mat_description", "month_date", "quantity_kg", "eur_per_kg",
        F.col("offer.source").alias("quote_source"), F.col("offer.row_idx").alias("quote_row_idx"), F.col("offer.quoted_at").alias("quoted_at"),
        quoted.alias("quoted_eur_kg"), ((F.col("eur_per_kg") - quoted) * F.col("quantity_kg")).alias("overpaid_eur"))
