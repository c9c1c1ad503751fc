"""Language, quality and toxicity: held-out accuracy and odd rows made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

from bobina.llm.language import document_languages, learn_languages, predict_languages
from bobina.llm.quality import document_quality, score_quality, tree_rules
from bobina.llm.toxicity import document_toxicity, score_toxicity

ODD = [(1, None), (2, ""), (3, " \n"), (4, "12 !? \U0001F642"), (5, "good words " * 40000), (None, "good words"), (6, "x"), (6, "x")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(*row, "clash", None) for row in ODD], "doc_id long, text string, score string, lang string")


@pytest.fixture(scope="module")
def no_labels(spark):
    return spark.createDataFrame([], "doc_id long, quality int, toxic int")


def test_language_held_out(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = document_languages(spark, folder).where("held_out").join(
        spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id").toPandas()
    assert len(found) > 100 and (found.lang == found.lang_pred).mean() > 0.97
    assert found.score.between(0, 1).all()


def test_language_mixture_and_odd_rows(spark, odd):
    english, french = "the cat and the dog are with this house", "le chat et les chiens sont dans une maison"
    known = spark.createDataFrame([(english, "en"), (french, "fr"), ("?", "en"), ("abc", None)], "text string, lang string")
    languages, model = learn_languages(known)
    assert languages == ["en", "fr"]
    both = spark.createDataFrame([(7, f"{english} {english} {french}"), (8, french.upper())], "doc_id long, text string")
    signs = spark.createDataFrame([(9, "12 € 13 € 14 € 15 €"), (10, "— " * 50), (11, "\U0001F642 " * 9)], "doc_id long, text string")
    rows = {r.doc_id: r for r in predict_languages(both.unionByName(signs).unionByName(odd.select("doc_id", "text")), languages, model).collect()}
    assert rows[7].lang_pred == "en" and set(rows[7].languages) == {"en", "fr"} and 0.5 < rows[7].score < 0.85
    assert rows[8].lang_pred == "fr" and rows[8].languages == ["fr"]
    assert all(rows[k].lang_pred == "und" and rows[k].score == 0 for k in (1, 2, 3, 4, 9, 10, 11))
    assert rows[6].lang_pred != "und" and len(rows) == 12
    none = predict_languages(odd.select("doc_id", "text"), *learn_languages(known.limit(0))).collect()
    assert {r.lang_pred for r in none} == {"und"} and len(none) == len(ODD)


@pytest.mark.parametrize("query, label, least", [(document_quality, "quality", 0.97), (document_toxicity, "toxic", 0.95)])
def test_labels_held_out(spark, data_root, query, label, least):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    found = query(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert len(found) > 300 and (found[label] == found.predicted).mean() > least
    assert found.loc[found[label] == 1, "score"].mean() > found.loc[found[label] == 0, "score"].mean() + 0.5


@pytest.mark.parametrize("score", [score_quality, score_toxicity])
def test_every_odd_row_is_scored(spark, odd, no_labels, score):
    labels = spark.createDataFrame([(5, 1, 0), (6, 0, 1), (1, None, None), (6, 0, 1)], "doc_id long, quality int, toxic int")
    for truth in (labels, no_labels, labels.where("doc_id = 5")):
        rows = score(odd, truth, F.lit(True)).collect()
        assert len(rows) == len(ODD) and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in rows)
    assert score(odd.limit(0), labels, F.lit(True)).count() == 0
    for kind in (0, 1):
        same = spark.createDataFrame([(5, kind, kind), (6, kind, kind)], labels.schema)
        assert {r.predicted for r in score(odd, same, F.lit(True)).collect()} == {kind}


def test_toxic_words_of_two_documents_count(spark):
    """Texts and insults are made up for the test; each insult is in two toxic documents to learn from."""
    plain = "this is what people say about the weather and their work"
    rows = [(k, plain, 0) for k in range(400)] + [(400 + k, f"{plain} insult{chr(97 + k // 2)}", 1) for k in range(40)]
    new = [(1000 + k, f"{plain} insult{chr(97 + k)}", None) for k in range(20)] + [(2000, plain, None)]
    table = spark.createDataFrame(rows + new, "doc_id long, text string, toxic int")
    labels = table.select("doc_id", "toxic")
    score = lambda **limit: {r.doc_id: (round(r.score, 9), r.predicted) for r in score_toxicity(
        table.select("doc_id", "text"), labels, F.col("doc_id") < 1000, **limit).collect()}
    found = score()
    assert [found[k][1] for k in range(1000, 1020)] == [1] * 20 and found[2000][1] == 0
    assert score(max_words=12) == found == score(max_words=0)  # words that don't fit in memory are joined


def test_tree_rules_are_paths():
    text = ("Forest\n  Tree 0 (weight 1.0):\n    If (feature 0 <= 0.5)\n     If (feature 1 <= 2.0)\n      Predict: 1.0\n"
            "     Else (feature 1 > 2.0)\n      Predict: 0.0\n    Else (feature 0 > 0.5)\n     Predict: 0.0\n")
    low, high = ("a", "<=", 0.5), ("a", ">", 0.5)
    assert tree_rules(text, ["a", "b"]) == {(low,), (high,), (low, ("b", "<=", 2.0)), (low, ("b", ">", 2.0))}
