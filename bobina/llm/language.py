"""Language identification that allows for documents in several languages.

Every language has a distribution of three-byte letter sequences. A document is a mixture of
languages: expectation-maximisation estimates its proportions from its words' likelihoods, and of
the nested sets of its likeliest languages the one with the best penalised likelihood counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from bobina.llm.corpus import read_documents
from bobina.llm.samples import remainder
from bobina.llm.words import Words, slices, words_of

BINS = 1 << 16
UNDETERMINED = "und"
ROUNDS, MORE_ROUNDS = 12, 4


def grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The bin of the three bytes around each letter byte, word by word, and each word's first."""
    size = words.stop - words.start
    first = np.cumsum(size) - size
    at = np.arange(size.sum()) + np.repeat(words.start - first, size)
    padded = np.concatenate([[0x20], words.data, [0x20]]).astype(np.uint32)
    before, here, after = padded[at], padded[at + 1], padded[at + 2]
    before[first] = 0x20
    after[first + size - 1] = 0x20
    return ((before << 16 | here << 8 | after) * np.uint32(2654435761)) >> np.uint32(16), first


def learn_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages named in ``lang`` and the log-probability of every bin in each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                langs = np.array(part.column("lang").to_pylist(), object)
                for lang in set(langs):
                    found, _ = grams(words_of(part.column("text").filter(pa.array(langs == lang)), fold=True))
                    counts[lang] = counts.get(lang, 0) + np.bincount(found, minlength=BINS)
        for lang, n in counts.items():
            bins = np.flatnonzero(n)
            yield pa.record_batch([pa.array([lang] * len(bins), pa.string()), pa.array(bins), pa.array(n[bins])],
                                  ["lang", "bin", "n"])

    # At most BINS rows for each language.
    table = (docs.where("lang is not null and text is not null").select("lang", "text")
             .mapInArrow(run, "lang string, bin long, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(table["lang"].unique())
    counts = np.full((len(languages), BINS), 0.5)
    counts[pd.Categorical(table["lang"], languages).codes, table["bin"]] += table["n"]
    return languages, np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32)


def proportions(likelihood: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Selected languages' proportions in each document, 0 for the others.

    ``likelihood`` has a row per word, scaled so that its best language has 1; document ``d`` owns
    the words from ``first[d]`` up to ``first[d + 1]`` and has one at least.
    """
    size = np.diff(first)
    doc = np.repeat(np.arange(len(size)), size)

    def improve(weights: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(rounds):
            shares = weights[doc] * likelihood
            shares /= shares.sum(1, keepdims=True) + 1e-30
            weights = np.add.reduceat(shares, first[:-1]) / size[:, None]
        fit = np.log((weights[doc] * likelihood).sum(1) + 1e-30)
        return weights, np.add.reduceat(fit, first[:-1])

    n = likelihood.shape[1]
    full, fit = improve(np.full((len(size), n), 1 / n, np.float32), ROUNDS)
    best, top = full, fit - 0.5 * (n - 1) * np.log(size + 1)
    place = np.argsort(np.argsort(-full, 1, kind="stable"), 1)
    for k in range(n - 1, 0, -1):
        some = np.where(place < k, full + 1e-6, 0)
        some, fit = improve((some / some.sum(1, keepdims=True)).astype(np.float32), MORE_ROUNDS if k > 1 else 0)
        fit = fit - 0.5 * (k - 1) * np.log(size + 1)
        best, top = np.where((fit >= top)[:, None], some, best), np.maximum(fit, top)
    return best


def predict_languages(docs: DataFrame, languages: list[str], model: np.ndarray) -> DataFrame:
    """Replace ``text`` by lang_pred, score (that language's share of the words) and languages (all
    selected ones, largest share first). Texts that are NULL or have no letter get ``und`` and 0."""
    table = np.ascontiguousarray(model.T)
    names = np.array([*languages, UNDETERMINED], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text")
                words = words_of(texts, fold=True)
                has = np.diff(words.first) > 0
                for d in np.flatnonzero(has):  # signs beyond ASCII count as letters above
                    if not any(map(str.isalpha, texts[int(d)].as_py())):
                        has[d] = False
                shares = np.zeros((len(texts), len(names)), np.float32)
                if languages and has.any():
                    found, first = grams(words)
                    fit = np.add.reduceat(table[found], first)
                    keep = np.repeat(has, np.diff(words.first))
                    size = np.diff(words.first)[has]
                    fit = np.exp(fit - fit.max(1, keepdims=True))[keep]
                    shares[has, :-1] = proportions(fit, np.concatenate([[0], np.cumsum(size)]))
                shares[~has | (len(languages) == 0), -1] = 1e-9
                order = np.argsort(-shares, 1, kind="stable")
                score = np.where(order[:, 0] < len(languages), shares.max(1), 0).clip(0, 1).astype(float)
                several = [[names[k] for k in row if s[k] > 0] for row, s in zip(order, shares)]
                yield pa.record_batch([*part.drop_columns(["text"]).columns, pa.array(names[order[:, 0]], pa.string()),
                                       pa.array(score), pa.array(several, pa.list_(pa.string()))],
                                      [*[c for c in part.schema.names if c != "text"], "lang_pred", "score", "languages"])

    kept = StructType([f for f in docs.schema if f.name != "text"])
    return docs.mapInArrow(run, kept.add("lang_pred", "string").add("score", "double").add("languages", ArrayType(StringType())))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; a fifth of them is held out of learning."""
    docs = read_documents(spark, folder)
    fold = remainder(F.col("doc_id"), 5)
    languages, model = learn_languages(docs.where(fold != 0))
    held = docs.select(F.col("doc_id").cast("long"), F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "text")
    return predict_languages(held, languages, model)
