"""Facet selections: filters as ANDs of value lists, and the selectable values of each facet.

Values of all facets come from one scan: each row emits one (facet, value) pair per facet through
``explode``, and one shuffle makes them distinct. Positions within a facet are exact ranks
(numeric facets by value, text by code point).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bobina.functions.formats import br_number
from bobina.operators.ranking import ranked


def selection_filter(selections: Mapping[str, Sequence[object]]) -> Column:
    """AND of ``column IN values`` over the non-empty lists; an empty list selects everything.
    NULL never matches a list."""
    cond = F.lit(True)
    for name, values in selections.items():
        if values:
            cond = cond & F.coalesce(F.col(name).isin(*values), F.lit(False))
    return cond


def filter_facets(df: DataFrame, selections: Mapping[str, Sequence[object]]) -> DataFrame:
    """Rows of ``df`` matching every non-empty selection list."""
    return df.filter(selection_filter(selections))


def facet_values(
    df: DataFrame, facets: Sequence[str], numeric: Sequence[str] = (),
    display: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Distinct non-NULL values per facet as ``(facet, value, position)``.

    ``value`` is the text of the value (``display[facet]`` when given, so equal displays merge);
    numeric facets are positioned by the smallest number showing that text, others by code point.
    """
    display = dict(display or {})
    pairs = F.explode(F.array(*[
        F.struct(
            F.lit(f).alias("facet"),
            (display[f] if f in display else F.col(f).cast("string")).alias("value"),
            (F.col(f).cast("double") if f in numeric else F.lit(None).cast("double")).alias("num"),
        )
        for f in facets
    ])).alias("p")
    distinct = (
        df.select(pairs).select("p.*")
        .filter(F.col("value").isNotNull())
        .groupBy("facet", "value").agg(F.min("num").alias("num"))
    )
    r = ranked(distinct, order=[F.col("num").asc_nulls_last(), F.col("value").asc()],
               partition_by=["facet"], rank_col="position")
    return r.select("facet", "value", F.col("position").cast("int").alias("position"))


def cascading_facet_values(
    df: DataFrame, facets: Sequence[str], selections: Mapping[str, Sequence[object]],
    numeric: Sequence[str] = (), display: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Facet values where each facet only sees rows kept by the selections of the facets before it.

    One scan: every row carries, per facet, whether it passes all earlier selections, and only
    passing rows emit a value for that facet.
    """
    display = dict(display or {})
    structs = []
    passed = F.lit(True)
    for f in facets:
        value = display[f] if f in display else F.col(f).cast("string")
        structs.append(F.struct(
            F.lit(f).alias("facet"),
            F.when(passed, value).alias("value"),
            (F.col(f).cast("double") if f in numeric else F.lit(None).cast("double")).alias("num"),
        ))
        chosen = selections.get(f) or []
        if chosen:
            passed = passed & F.coalesce(F.col(f).isin(*chosen), F.lit(False))
    distinct = (
        df.select(F.explode(F.array(*structs)).alias("p")).select("p.*")
        .filter(F.col("value").isNotNull())
        .groupBy("facet", "value").agg(F.min("num").alias("num"))
    )
    r = ranked(distinct, order=[F.col("num").asc_nulls_last(), F.col("value").asc()],
               partition_by=["facet"], rank_col="position")
    return r.select("facet", F.col("value").alias("display"), F.col("position").cast("int").alias("position"))


def integer_display(col: Column) -> Column:
    """Number shown as a grouped integer rounded half to even ('1.234'); NULL stays NULL."""
    return F.when(col.isNotNull(), br_number(col, 0))
