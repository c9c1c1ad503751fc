"""Cell-cleaning expressions against the rules, worked examples and plain-Python versions."""

import datetime as dt
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bobina.functions.dates import parse_date, parse_dates, parse_month, parse_months
from bobina.functions.formats import br_number, brl, br_integer_or_text
from bobina.functions.labels import supplier_code, supplier_name
from bobina.functions.numbers import coerce_number, parse_amount, parse_amounts
from bobina.functions.text import normalize_key


def column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


AMOUNTS = [
    ("R$ 1.234,56", 1234.56), ("$1,234.56", 1234.56), ("1,234", 1.234), ("1.234", 1.234),
    ("12,5%", 12.5), ("(7,5)", 7.5), ("1.234.567", 1234.567), ("--", None), ("abc", None),
    ("1,234,567", None), ("12-", None), (None, None), (" NaN ", None), ("5.260,0", 5260.0),
    ("€ 1,618.22", 1618.22), ("12.500", 12.5), ("EUR 1.234,56", 1234.56), ("-5", -5.0),
]


def test_parse_amount_examples(spark):
    got = column(spark, [v for v, _ in AMOUNTS], parse_amount)
    assert got == [e for _, e in AMOUNTS]


def test_receipt_amounts_do_not_repair_dots(spark):
    got = column(spark, ["1.234.567", "12.500", "5.260,0", "n/d", "0"], lambda c: parse_amount(c, repair_dots=False))
    assert got == [None, 12.5, 5260.0, None, 0.0]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.sampled_from(["R$ {}", "{} €", " {}", "$ {}", "{}%", "EUR {}"]), st.booleans()),
                min_size=1, max_size=40))
def test_written_amounts_come_back(spark, numbers):
    """Amounts in cents, written in Brazilian or US style with noise around them."""
    texts = []
    for cents, frame, brazilian in numbers:
        text = f"{cents / 100:,.2f}"
        texts.append(frame.format(text.translate(str.maketrans(",.", ".,")) if brazilian else text))
    df = spark.createDataFrame(list(enumerate(texts)), "i int, v string")
    for repair in (True, False):
        got = [r[0] for r in parse_amounts(df, {"a": "v"}, repair).orderBy("i").select("a").collect()]
        assert got == [cents / 100 for cents, _, _ in numbers]


def test_coerce_number_is_strict(spark):
    values = [" 56 ", "45.0", "n/a", "", None, "1,5", "1.234,56", "inf", "NaN", "-3", "1e3", ".5", "+2"]
    assert column(spark, values, coerce_number) == [56.0, 45.0, None, None, None, None, None, None, None, -3.0, 1000.0, 0.5, 2.0]


DATES = [
    ("45292", dt.datetime(2024, 1, 1)), ("45292.5", dt.datetime(2024, 1, 1, 12)),
    ("03/04/2024", dt.datetime(2024, 4, 3)), ("31/02/2024", None), ("19999", None),
    ("2024-01-03 00:00:00", dt.datetime(2024, 1, 3)), ("2022-09-12T08:30:00", dt.datetime(2022, 9, 12, 8, 30)),
    ("15.01.2024", dt.datetime(2024, 1, 15)), ("1-2-2024 10:30", dt.datetime(2024, 2, 1, 10, 30)),
    ("TBD", None), ("", None), (None, None), ("00.00.0000", None), ("2025-13-01", None),
    ("20000", dt.datetime(1954, 10, 3)), ("90000", dt.datetime(2146, 5, 29)), ("90000.1", None),
]


def test_parse_date_examples(spark):
    expected = [e for _, e in DATES]
    assert column(spark, [v for v, _ in DATES], parse_date) == expected
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(DATES)], "i int, v string")
    assert [r[0] for r in parse_dates(df, {"d": "v"}).orderBy("i").select("d").collect()] == expected


def test_text_dates_without_serials(spark):
    assert column(spark, ["45292", "03/04/2024"], lambda c: parse_date(c, serials=False)) == [None, dt.datetime(2024, 4, 3)]


MONTHS = [("45306", dt.date(2024, 1, 1)), ("01.2024", dt.date(2024, 1, 1)), ("1/2024", dt.date(2024, 1, 1)),
          ("15/01/2024", dt.date(2024, 1, 1)), ("2024-01-03 00:00:00", dt.date(2024, 1, 1)),
          ("13/2024", None), ("2024", None), ("TBD", None), ("", None), (None, None)]


def test_parse_month_examples(spark):
    expected = [e for _, e in MONTHS]
    assert column(spark, [v for v, _ in MONTHS], parse_month) == expected
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(MONTHS)], "i int, v string")
    assert [r[0] for r in parse_months(df, "m", "v").orderBy("i").select("m").collect()] == expected


def test_supplier_labels(spark):
    labels = ["100001 / A / B", "123456 - ACME", "ACME", "Papelaria Sul", None, "  010001 - Graluxita Insumos Inc. "]
    assert column(spark, labels, supplier_name) == ["A / B", "ACME", "ACME", "Sul", None, "Graluxita Insumos Inc."]
    assert column(spark, labels, supplier_code) == ["100001", "123456", "ACME", "Papela", None, "010001"]


def test_normalize_examples(spark):
    values = ["  Preço\n Atual ", "g/m²", None, "a €", "Acmé  Papéis", "ACME PAPEIS", "½ Ĳ", " x "]
    assert column(spark, values, normalize_key) == ["preco atual", "g/m2", "", "a ", "acme papeis", "acme papeis", "12 ij", "x"]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(st.tuples(st.sampled_from("aeiouncAEIOUNC"), st.sampled_from(["", "\u0301", "\u0303", "\u0308", "\u0327"])), min_size=1,
                         max_size=8), min_size=1, max_size=30))
def test_accents_and_case_fold_away(spark, words):
    texts = ["  " + unicodedata.normalize("NFC", "".join(letter + mark for letter, mark in word)) + " \n x" for word in words]
    assert column(spark, texts, normalize_key) == ["".join(letter for letter, _ in word).lower() + " x" for word in words]


def test_formats(spark):
    assert column(spark, [1234.5, 2.675, 0.125, -1234567.891, None], lambda c: br_number(c, 2), "double") == [
        "1.234,50", "2,67", "0,12", "-1.234.567,89", ""]
    assert column(spark, [2.5, 3.5, 1234.0], lambda c: br_number(c, 0), "double") == ["2", "4", "1.234"]
    assert column(spark, [1234.4, -5.0, None], brl, "double") == ["R$ 1.234", "R$ -5", "-"]
    assert column(spark, ["30", "30/60/90", None, "1234"], br_integer_or_text) == ["30", "30/60/90", "", "1.234"]


def test_percent_and_report_formats(spark):
    from bobina.functions.formats import br_percent, format_report

    assert column(spark, [0.1234, 1.0, None, -0.05, 0.1235, 0.0005, 12.5], br_percent, "double") == [
        "12,3%", "100,0%", "-", "-5,0%", "12,3%", "0,1%", "1250,0%"]
    df = spark.createDataFrame([(1234.5, 3, 0.5, dt.date(2024, 1, 31), "x")],
                               "v double, n int, p double, d date, t string")
    row = format_report(df, {"v": "decimal", "n": "integer", "p": "percent", "d": "date"}).first()
    assert tuple(row) == ("1.234,50", "3", "50,0%", "31/01/2024", "x")
