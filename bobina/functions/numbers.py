"""Number parsing for spreadsheet cells.

Two rules exist. *Amounts* (:func:`parse_amount`) read Brazilian or US money text with currency
noise: ``'R$ 1.234,56'`` and ``'$1,234.56'`` both give 1234.56. *Strict numbers*
(:func:`coerce_number`) accept only plain decimal text with an optional exponent and no locale
handling, so ``'1,5'`` is NULL. Both are pure column expressions (no Python UDFs) and never raise
under ANSI mode: invalid text gives NULL.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bobina.functions.text import strip_ws

# Text that reads as "no value" in an amount cell, compared after strip and lower-casing.
EMPTY_AMOUNT_WORDS = ("", "nan", "none", "-", "--")

_DECIMAL_TEXT = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_STRICT_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _amount_stages(repair_dots: bool):
    """The amount rule as three column steps: (strip) -> (keep digits and separators) -> (value)."""

    def kept_of(text: Column) -> Column:
        return F.regexp_replace(text, r"[^0-9,.\-]", "")

    def value_of(text: Column, kept: Column) -> Column:
        has_comma = F.instr(kept, ",") > 0
        has_dot = F.instr(kept, ".") > 0
        if repair_dots:
            dots_only = F.regexp_replace(kept, r"\.(?=.*\.)", "")
        else:
            dots = F.length(kept) - F.length(F.translate(kept, ".", ""))
            dots_only = F.when(dots <= 1, kept)
        canonical = (
            F.when(has_comma & has_dot & kept.rlike(r",[^.]*$"),
                   F.translate(F.translate(kept, ".", ""), ",", "."))
            .when(has_comma & has_dot, F.translate(kept, ",", ""))
            .when(has_comma, F.translate(kept, ",", "."))
            .otherwise(dots_only)
        )
        valid = (
            text.isNotNull()
            & ~F.lower(text).isin(*EMPTY_AMOUNT_WORDS)
            & ~kept.isin("", "-", ".", ",")
            & canonical.rlike(_DECIMAL_TEXT)
        )
        return F.when(valid, canonical.try_cast("double"))

    return kept_of, value_of


def parse_amount(col: Column, repair_dots: bool = True) -> Column:
    """Parse amount text into a double; NULL when the text is no valid amount.

    Currency signs, '%' and spaces are dropped, then everything but digits, ',', '.' and '-'.
    With both separators the later one is the decimal mark; with commas only, each comma becomes a
    decimal point (so two commas are invalid). With several dots and no comma, ``repair_dots``
    keeps only the last dot ('1.234.567' -> 1234.567); without it such text is NULL. '%' does not
    scale and parentheses do not negate. For many columns prefer :func:`parse_amounts`.
    """
    kept_of, value_of = _amount_stages(repair_dots)
    text = strip_ws(col.cast("string"))
    return value_of(text, kept_of(text))


def parse_amounts(df: DataFrame, columns: Mapping[str, str], repair_dots: bool = True) -> DataFrame:
    """Add ``out`` = :func:`parse_amount` of ``in`` for each ``out: in``, staged in projections so
    every intermediate value is computed once per cell."""
    kept_of, value_of = _amount_stages(repair_dots)
    names = {out: (f"_at_{i}", f"_ak_{i}") for i, out in enumerate(columns)}
    staged = df.withColumns({t: strip_ws(F.col(src).cast("string")) for (t, _), src in zip(names.values(), columns.values())})
    staged = staged.withColumns({k: kept_of(F.col(t)) for t, k in names.values()})
    staged = staged.withColumns({out: value_of(F.col(t), F.col(k)) for out, (t, k) in names.items()})
    return staged.drop(*[c for pair in names.values() for c in pair])


def coerce_number(col: Column) -> Column:
    """Strictly convert number text to a double: sign, digits, optional fraction and exponent.

    Anything else is NULL, including '', 'n/a', '1,5', '1.234,56', 'inf' and 'NaN'.
    """
    text = strip_ws(col.cast("string"))
    return F.when(text.rlike(_STRICT_NUMBER), text.try_cast("double"))


def cell_amount(kind: Column, value: Column, repair_dots: bool = True) -> Column:
    """Amount of a typed spreadsheet cell: number cells as they are, text by :func:`parse_amount`,
    datetime and other cells NULL."""
    return (
        F.when(kind == "number", value.try_cast("double"))
        .when(kind == "text", parse_amount(value, repair_dots))
    )
