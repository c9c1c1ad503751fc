"""The corpus pipeline stage by stage, on rows made up for the test and on sample documents."""

import os

from corpus_pipeline import STAGES, run

LINE = "this is the sentence that several of the documents here share with each other word by word"

# Columns named as the stages' own ones; they must pass through unchanged.
CLASHING = ("kept", "copies", "copy", "key_id", "key_hash", "document", "document_copies", "text_hash", "class_key", "taken", "size", "label")


def test_stages_take_effect(spark):
    body = lambda k, n=60: " ".join(f"word{k}x{i}" for i in range(n))
    rows = [(1, body(1)), (2, body(1)), (3, body(1, 58) + " other end"), (4, None), (5, " 12 "), (6, f"{LINE} {body(6)}"),
            (7, f"{body(7)} {LINE}"), (None, body(8)), (9, "é�" + LINE + "é � x"), (10, body(10)), (10, body(10))]
    docs = spark.createDataFrame([(d, t, "en", f"s{k % 2}", 1, k, *CLASHING) for k, (d, t) in enumerate(rows)],
                                 "doc_id long, text string, lang string, source string, n_chars long, rank int"
                                 + "".join(f", {name} string" for name in CLASHING))
    stages = dict(STAGES)
    for name, left in (("language", {1, 2, 3, 6, 7, None, 9, 10}), ("near_duplicates", {1, 6, 7, None, 9, 10}),
                       ("passages", {1, 6, 7, None, 9, 10})):
        columns = docs.columns
        docs = stages[name](spark, docs, "").cache()
        assert docs.columns == columns and {r.doc_id for r in docs.collect()} == left
    texts = {r.doc_id: r for r in docs.collect()}
    assert len(texts) == docs.count() and LINE in texts[6].text and LINE not in texts[7].text
    assert texts[7].n_chars == len(texts[7].text) and texts[9].text == "é�é � x"
    mixed = stages["mixing"](spark, docs, "")
    assert mixed.columns == docs.columns and {r.doc_id for r in mixed.collect()} <= set(texts) and mixed.count() > 3
    assert all(r[name] == name for r in mixed.collect() for name in CLASHING)
    assert stages["packing"](spark, mixed, "").count() >= mixed.count()


def test_mixing_leaves_out_texts_of_blanks_alone(spark):
    """Such texts are what removed passages can leave; they have no word that the mix could take."""
    texts = [" ", "\n\n", *[" ".join(f"word{k}x{i}" for i in range(80)) for k in range(12)]]
    docs = spark.createDataFrame([(k, text, "en", f"s{k % 2}", len(text)) for k, text in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    mixed = {r.doc_id for r in dict(STAGES)["mixing"](spark, docs, "").collect()}
    assert mixed and mixed <= set(range(2, len(texts)))


def test_whole_pipeline(spark, data_root):
    packed = run(spark, os.path.join(data_root, "sf0.001"))
    assert packed.count() > 100 and packed.agg({"length": "max"}).first()[0] <= 2048


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in STAGES:
        assert stage(spark, docs, "").count() == 0
