"""Reports over deduplicated quote offers: ranking, export text, audit, summaries and facets.

Everything is computed per workbook (``source``). Per-group "best row" picks use ``min`` over an
ordering struct, which aggregates partially on the map side, so a workbook or paper with very many
offers never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bobina.functions.formats import br_date, br_integer_or_text, br_number
from bobina.operators.facets import cascading_facet_values, filter_facets, integer_display
from bobina.operators.quotes import keep_offer, number_repeats
from bobina.operators.ranking import exact_sum, ranked

COMPARISON_COLUMNS = (
    "source", "row_idx", "paper_type", "gsm", "supplier", "current_price", "currency", "pv_kg",
    "pv_m2", "price_updated_at", "payment_terms", "lot_ton",
)
QUOTE_FACETS = ("paper_type", "gsm", "supplier", "currency", "lot_ton")
# Selections of the standard filtered views.
STANDARD_QUOTE_SELECTION = {"paper_type": ["offset", "couche brilho"], "gsm": [90, 115],
                            "supplier": [], "currency": [], "lot_ton": []}
FACET_SELECTION = {"paper_type": ["offset"], "gsm": [], "supplier": [], "currency": [], "lot_ton": []}
EPOCH = "1970-01-01 00:00:00"


def _nulls_last(col: str) -> list[Column]:
    """Ordering fields that sort NULL after every value inside a struct."""
    return [F.col(col).isNull().alias(f"{col}_null"), F.col(col).alias(col)]


def quote_comparison(deduped: DataFrame) -> DataFrame:
    """Offers ranked within each workbook, cheapest present value per m² first (ties by paper type,
    grammage, supplier, NULLs last, then row)."""
    r = ranked(deduped.select(*COMPARISON_COLUMNS), order=[
        F.col("pv_m2").asc_nulls_last(), F.col("paper_type").asc_nulls_last(),
        F.col("gsm").asc_nulls_last(), F.col("supplier").asc_nulls_last(), F.col("row_idx").asc(),
    ], partition_by=["source"])
    return r.select(*COMPARISON_COLUMNS, F.col("rank").cast("int").alias("rank"))


def ranked_quotes_export(comparison: DataFrame) -> DataFrame:
    """The ranked offers as the Brazilian text table buyers export; NULL gives ''."""
    def text(col: str, decimals: int) -> Column:
        return br_number(F.col(col), decimals)

    return comparison.select(
        "source", "rank", F.coalesce("paper_type", F.lit("")).alias("paper_type"),
        text("gsm", 0).alias("gsm_text"), F.coalesce("supplier", F.lit("")).alias("supplier"),
        text("current_price", 2).alias("current_price_text"),
        F.coalesce("currency", F.lit("")).alias("currency"),
        text("pv_kg", 2).alias("pv_kg_text"), text("pv_m2", 2).alias("pv_m2_text"),
        br_date(F.col("price_updated_at")).alias("price_date_text"),
        br_integer_or_text(F.col("payment_terms")).alias("payment_terms_text"),
        text("lot_ton", 0).alias("lot_text"),
    )


def quote_audit(headers: DataFrame, offers: DataFrame) -> DataFrame:
    """Per workbook with a header: offer rows in, rows left by cleaning and deduplication, removed
    rows and the reduction in percent (0 for none)."""
    found = headers.filter(F.col("header_row").isNotNull()).select("source")
    marked = number_repeats(offers.withColumn("valid", keep_offer()), "valid")
    counts = marked.groupBy("source").agg(
        F.count(F.lit(1)).alias("original_count"), F.count_if(F.col("valid") & (F.col("repeat") == 1)).alias("final_count"))
    o, f = (F.coalesce(F.col(c), F.lit(0)) for c in ("original_count", "final_count"))
    return found.join(counts, "source", "left").select(
        "source", o.alias("original_count"), f.alias("final_count"), (o - f).alias("removed_count"),
        F.when(o > 0, (o - f).cast("double") / o.cast("double") * 100.0).otherwise(F.lit(0.0)).alias("reduction_pct"),
    )


def supplier_mean_tco(deduped: DataFrame) -> DataFrame:
    """Plain mean TCO per kg of each supplier's offers per workbook, ranked cheapest first."""
    means = deduped.filter(F.col("tco_kg").isNotNull()).groupBy("source", "supplier").agg(
        # Exact sums, so equal prices give equal means whatever the row order.
        (exact_sum(F.col("tco_kg")) / F.count(F.lit(1))).alias("mean_tco_kg"), F.count(F.lit(1)).alias("offers"))
    r = ranked(means, order=[F.col("mean_tco_kg").asc(), F.col("supplier").asc_nulls_last()],
               partition_by=["source"])
    return r.select("source", "supplier", "mean_tco_kg", "offers", F.col("rank").cast("int").alias("rank"))


def quote_summary(deduped: DataFrame) -> DataFrame:
    """Per workbook: best present values, the best supplier, paper types, latest price date, offers."""
    newest_first = F.timestamp_diff("MICROSECOND", F.col("price_updated_at"), F.lit(EPOCH).cast("timestamp_ntz"))
    order = F.struct(
        F.col("pv_kg"), *_nulls_last("paper_type"), *_nulls_last("gsm"), *_nulls_last("supplier"),
        *_nulls_last("current_price"), F.col("price_updated_at").isNull().alias("date_null"),
        newest_first.alias("newest_first"), F.col("row_idx"), F.col("supplier").alias("best_supplier"),
    )
    typed = F.when(F.col("paper_type") != "", F.col("paper_type"))
    s = deduped.groupBy("source").agg(
        F.min("pv_kg").alias("best_pv_kg"),
        F.min("pv_m2").alias("best_pv_m2"),
        F.min(F.when(F.col("pv_kg").isNotNull(), order)).alias("_best"),
        F.max(F.col("paper_type").isNotNull()).alias("_type_bound"),
        F.count_distinct(typed).alias("_types"),
        F.max(typed).alias("_one_type"),
        F.max("price_updated_at").alias("latest_price_date"),
        F.count(F.lit(1)).alias("offers"),
    )
    return s.select(
        "source", "best_pv_kg", "best_pv_m2",
        F.coalesce(F.col("_best.best_supplier"), F.lit("N/A")).alias("best_supplier"),
        F.when(~F.col("_type_bound"), F.lit("N/A"))
        .when(F.col("_types") == 1, F.col("_one_type"))
        .otherwise(F.concat(F.col("_types").cast("string"), F.lit(" tipos"))).alias("paper_types"),
        "latest_price_date", "offers",
    )


def best_offer_per_paper(deduped: DataFrame) -> DataFrame:
    """Per workbook, paper type and grammage: the offer with the lowest present value per m²."""
    best = F.struct("pv_m2", *_nulls_last("supplier"), "row_idx", "pv_kg", "current_price", "currency")
    g = deduped.filter(F.col("pv_m2").isNotNull()).groupBy("source", "paper_type", "gsm").agg(
        F.min(best).alias("b"), F.count(F.lit(1)).alias("offers"),
        F.count_distinct("supplier").alias("suppliers"))
    return g.select(
        "source", "paper_type", "gsm", F.col("b.row_idx").alias("row_idx"), F.col("b.supplier").alias("supplier"),
        F.col("b.pv_m2").alias("pv_m2"), F.col("b.pv_kg").alias("pv_kg"),
        F.col("b.current_price").alias("current_price"), F.col("b.currency").alias("currency"),
        "offers", "suppliers",
    )


def filter_quotes(deduped: DataFrame, selections=STANDARD_QUOTE_SELECTION) -> DataFrame:
    """Offers matching every non-empty selection list."""
    return filter_facets(deduped, selections)


def quote_facets(deduped: DataFrame, selections=FACET_SELECTION) -> DataFrame:
    """Selectable values per quote facet, each seeing only rows left by the earlier selections."""
    return cascading_facet_values(
        deduped, QUOTE_FACETS, selections, numeric=("gsm", "lot_ton"),
        display={"gsm": integer_display(F.col("gsm")), "lot_ton": integer_display(F.col("lot_ton"))},
    )
