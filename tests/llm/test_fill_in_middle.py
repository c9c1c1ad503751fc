"""Rearranged texts against the rules applied with regular expressions; texts are made up for the test."""

import hashlib
import random
import re

import numpy as np
import pytest

from bobina.llm import fill_in_middle as fim

UNITS = re.compile("[A-Za-z]+|[^A-Za-z]", re.S)
TEXTS = ["", None, "a", "word", "two words", "é à l'œuvre, 日本語 \U0001F642\U0001F642x", " \n\t\r\x00 ", "has <P> inside", "<M>", "<S",
         "<<P", "tail <", "a>b<", "x" * 70000, "ab, " * 40000, "the same", "the same"]


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    units = UNITS.findall(text)
    n = len(units)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_rules(spark):
    random.seed(4)
    noise = ["".join(random.choices("ab<>PSM é\n日", k=random.randint(1, 40))) for _ in range(300)]
    rows = [(k, text, 1) for k, text in enumerate(TEXTS + noise)] + [(None, "no id", 1), (3, "word", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form int").repartition(3)
    done = fim.fill_in_middle(docs)
    done = done.withColumn("again", fim.restored(done.output, done.form)).collect()
    assert len(done) == len(rows)
    texts = {k: text for k, text, _ in rows}
    for r in done:
        chars = lambda part: None if part is None else len(part)
        assert (r.n, r.form, chars(r.prefix), chars(r.middle), r.output) == expected(r.doc_id, texts[r.doc_id])
        assert r.again == (texts[r.doc_id] or "")
    assert {r.form for r in done} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("steps", [[], [5], [1] * 5000, [1, 900] * 3000, [3, 1, 200000, 1, 1] * 300])
def test_index_is_exact(steps):
    places = np.cumsum([0, *steps])
    index = fim.PlaceIndex(places)
    assert index[np.arange(len(places))].tolist() == places.tolist()
    assert len(index.first) <= len(places) // 2 + 1


def test_empty_table(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
