"""Brazilian report text: '.' groups thousands and ',' is the decimal mark.

Numbers are rounded half to even on their double value (``format_number`` semantics), so 2.675
gives '2,67' and 0.125 gives '0,12'. All formats are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bobina.functions.numbers import coerce_number

# Month short names used on receipt charts and facets, January to December.
MONTH_LABELS = ("jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set", "out", "nov", "dez")


def br_number(col: Column, decimals: int = 2, null_text: str = "") -> Column:
    """``1234.5`` -> ``'1.234,50'`` (at 2 decimals); NULL -> ``null_text``."""
    us = F.format_number(col.cast("double"), decimals)
    return F.coalesce(F.translate(us, ",.", ".,"), F.lit(null_text))


def brl(col: Column, null_text: str = "-") -> Column:
    """Money in reais with no decimals: ``'R$ 1.234'``, ``'R$ -5'``; NULL -> ``'-'``."""
    return F.when(col.isNull(), F.lit(null_text)).otherwise(
        F.concat(F.lit("R$ "), br_number(col, 0))
    )


def br_integer_or_text(col: Column) -> Column:
    """Plain-number text as a grouped integer ('1.234'); other text unchanged; NULL -> ''."""
    number = coerce_number(col)
    return (
        F.when(col.isNull(), F.lit(""))
        .when(number.isNotNull(), br_number(number, 0))
        .otherwise(col.cast("string"))
    )


def br_date(col: Column, null_text: str = "") -> Column:
    """``dd/MM/yyyy``; NULL -> ``null_text``."""
    return F.coalesce(F.date_format(col, "dd/MM/yyyy"), F.lit(null_text))


def month_label(month: Column) -> Column:
    """Short month name for a month number 1-12, NULL otherwise."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_LABELS]), month.cast("int"))


def br_percent(col: Column, decimals: int = 1, null_text: str = "-") -> Column:
    """A 0-1 ratio as percent text, x 100 without grouping: ``0.1234`` -> ``'12,3%'``; NULL -> ``'-'``."""
    # Rounded from the double itself; the grouping commas go and the point becomes a comma.
    text = F.translate(F.format_number(col.cast("double") * 100, decimals), ".,", ",")
    return F.when(col.isNull(), F.lit(null_text)).otherwise(F.concat(text, F.lit("%")))


def format_report(df: DataFrame, spec: dict[str, str]) -> DataFrame:
    """Render report columns as text by ``spec``: ``{column: kind}`` with kind one of
    ``decimal`` (2 places), ``integer`` (grouped), ``brl``, ``percent`` (0-1 ratio) or ``date``.
    Other columns are kept as they are."""
    render = {
        "decimal": lambda c: br_number(c, 2),
        "integer": lambda c: br_number(c, 0),
        "brl": brl,
        "percent": br_percent,
        "date": br_date,
    }
    return df.select(*[
        render[spec[c]](F.col(c)).alias(c) if c in spec else F.col(c) for c in df.columns
    ])
