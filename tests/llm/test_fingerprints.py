"""Fingerprints against exact shares of common word runs."""

import hashlib
import os

import pyarrow as pa

from bobina.llm.fingerprints import document_fingerprints, edited, fingerprint_documents, fingerprints, likeness


def runs(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_likeness_follows_common_runs(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    order = sorted(texts)
    found = {r.doc_id: r for r in document_fingerprints(spark, folder).collect()}
    assert sorted(found) == order
    errors = []
    for doc_id, following in zip(order, order[1:] + order[:1]):
        text, changed = texts[doc_id], edited(texts[doc_id], texts[following])
        row = found[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        for other, value in ((changed, row.near_edited), (texts[following], row.near_next)):
            a, b = runs(text), runs(other)
            errors.append(abs(value - (len(a & b) / len(a | b) if a | b else 1)))
    assert sum(errors) / len(errors) < 0.03 and max(errors) < 0.25


def test_odd_rows(spark):
    rows = [(None, "a b"), (1, None), (2, ""), (3, "one"), (3, "one"), (9, "w " * 300000), (10, "é ü"), (11, " ")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, fingerprint string")
    found = fingerprint_documents(docs).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in found) == sorted((d or 0, len(t or "")) for d, t in rows)
    by_id = {r.doc_id: r for r in found}
    assert by_id[1].fingerprint == by_id[2].fingerprint == by_id[11].fingerprint == "0" * 256
    assert (by_id[1].near_next, by_id[2].near_next, by_id[11].near_next) == (1, 0, 0)
    assert fingerprint_documents(docs.limit(0)).count() == 0
    assert fingerprint_documents(docs.where("doc_id = 10")).first().near_next == 1


def test_equal_texts_have_equal_fingerprints():
    a = fingerprints(pa.array(["some few words in a row here", "x", "some few words in a row here"]))
    assert (a[0] == a[2]).all() and likeness(a[:1], a[2:], a[:1, 0] >= 0, a[:1, 0] >= 0)[0] == 1
