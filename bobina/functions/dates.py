"""Date parsing for spreadsheet cells.

One rule reads every date cell: a plain decimal number from 20000 to 90000 is a spreadsheet day
serial (days since 1899-12-30, the fraction being the time of day, rounded to the microsecond);
otherwise ISO ``yyyy-MM-dd`` or day-first ``d/M/yyyy`` (with '/', '-' or '.') are accepted, each
with an optional ``HH:mm[:ss]`` after a space or 'T'. Impossible dates and any other text give
NULL. Results are zone-less ``timestamp_ntz`` values.

:func:`parse_dates` is the DataFrame form used by the jobs: it stages the work in projections
(trim, then split into fields, then assemble) so each regular expression runs once per cell.
:func:`parse_date` is the same rule as one column expression.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bobina.functions.text import strip_ws

# Spreadsheet day serials accepted as dates (1954-10-03 to 2146-05-29).
SERIAL_MIN = 20000
SERIAL_MAX = 90000
SERIAL_EPOCH = "1899-12-30 00:00:00"
MICROS_PER_DAY = 86_400_000_000

_PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_TIME = r"(?:[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2})?)?"
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}" + _TIME + "$"
_DAY_FIRST = r"^[0-9]{1,2}([/.\-])[0-9]{1,2}\1[0-9]{4}" + _TIME + "$"
_FIELD_SEPARATORS = r"[-/.T: ]"
_MONTH_YEAR = r"^[0-9]{1,2}[/.][0-9]{4}$"


def _serial(text_or_days: Column) -> Column:
    days = text_or_days.try_cast("decimal(38,12)")
    micros = F.round(days * F.lit(MICROS_PER_DAY)).try_cast("bigint")
    return F.when(
        (days >= SERIAL_MIN) & (days <= SERIAL_MAX),
        F.timestamp_add("MICROSECOND", micros, F.lit(SERIAL_EPOCH).cast("timestamp_ntz")),
    )


def _kind(text: Column) -> Column:
    """0 empty, 1 plain number, 2 ISO, 3 day-first, 4 anything else."""
    return (
        F.when(text.isNull() | (text == ""), F.lit(0))
        .when(text.rlike(_PLAIN_NUMBER), F.lit(1))
        .when(text.rlike(_ISO), F.lit(2))
        .when(text.rlike(_DAY_FIRST), F.lit(3))
        .otherwise(F.lit(4))
    )


def _assemble(text: Column, kind: Column, parts: Column, serials: bool, days: Column | None = None) -> Column:
    """Build the timestamp. ISO text has fixed field positions; day-first text uses ``parts``."""
    def part(i: int) -> Column:
        return F.try_element_at(parts, F.lit(i)).try_cast("int")

    def at(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).try_cast("int")

    iso = kind == 2
    stamp = F.when(iso, F.try_make_timestamp_ntz(
        at(1, 4), at(6, 2), at(9, 2),
        F.coalesce(at(12, 2), F.lit(0)), F.coalesce(at(15, 2), F.lit(0)),
        F.coalesce(at(18, 2), F.lit(0)).cast("decimal(8,6)"),
    )).when(kind == 3, F.try_make_timestamp_ntz(
        part(3), part(2), part(1),
        F.coalesce(part(4), F.lit(0)), F.coalesce(part(5), F.lit(0)),
        F.coalesce(part(6), F.lit(0)).cast("decimal(8,6)"),
    ))
    if serials:
        stamp = F.when(kind == 1, _serial(text if days is None else days)).otherwise(stamp)
    return stamp


def parse_date(col: Column, serials: bool = True) -> Column:
    """Parse one date cell into ``timestamp_ntz`` (``serials=False`` reads text forms only)."""
    text = strip_ws(col.cast("string"))
    return _assemble(text, _kind(text), F.split(text, _FIELD_SEPARATORS), serials)


def parse_dates(df: DataFrame, columns: Mapping[str, str], serials: bool = True) -> DataFrame:
    """Add ``out`` = parsed ``in`` for each ``out: in`` of ``columns``, staged so each regular
    expression is evaluated once per cell."""
    tmp = {out: (f"_dt_{i}", f"_dk_{i}", f"_dp_{i}") for i, out in enumerate(columns)}
    staged = df.withColumns({t: strip_ws(F.col(src).cast("string")) for (t, _, _), src in zip(tmp.values(), columns.values())})
    staged = staged.withColumns({k: _kind(F.col(t)) for t, k, _ in tmp.values()})
    staged = staged.withColumns({
        p: F.when(F.col(k) == 3, F.split(F.col(t), _FIELD_SEPARATORS)) for t, k, p in tmp.values()
    })
    staged = staged.withColumns({
        f"{t}_days": F.when(F.col(k) == 1, F.col(t).try_cast("decimal(38,12)")) for t, k, _ in tmp.values()
    })
    staged = staged.withColumns({
        out: _assemble(F.col(t), F.col(k), F.col(p), serials, F.col(f"{t}_days"))
        for out, (t, k, p) in tmp.items()
    })
    return staged.drop(*[c for names in tmp.values() for c in names], *[f"{t}_days" for t, _, _ in tmp.values()])


def _month_from_text(text: Column, parsed: Column) -> Column:
    parts = F.split(text, "[/.]")
    month = F.try_element_at(parts, F.lit(1)).try_cast("int")
    year = F.try_element_at(parts, F.lit(2)).try_cast("int")
    direct = F.when((month >= 1) & (month <= 12), F.to_date(F.try_make_timestamp_ntz(
        year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)"))))
    return F.when(text.rlike(_MONTH_YEAR), direct).otherwise(F.trunc(F.to_date(parsed), "month"))


def parse_month(col: Column) -> Column:
    """First day of the month a month cell names, as a ``date``.

    ``M/yyyy`` and ``M.yyyy`` (month 1 to 12) name the month directly; any other text is read as a
    date by :func:`parse_date` and truncated to its month.
    """
    text = strip_ws(col.cast("string"))
    return _month_from_text(text, parse_date(text))


def parse_months(df: DataFrame, out: str, src: str) -> DataFrame:
    """DataFrame form of :func:`parse_month`, staged like :func:`parse_dates`."""
    staged = df.withColumn("_mt", strip_ws(F.col(src).cast("string")))
    staged = parse_dates(staged, {"_md": "_mt"})
    return staged.withColumn(out, _month_from_text(F.col("_mt"), F.col("_md"))).drop("_mt", "_md")
