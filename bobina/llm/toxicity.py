"""Toxicity from class-conditional Kneser-Ney word models.

Toxic and ordinary documents each have a discounted distribution of words. What the discount frees
goes to one shared distribution, in which a word counts once for every document it occurs in, so
that a rare word says little about either class. Every word counts for which the numbers of toxic
and ordinary documents with it are unlikely to differ by chance. A text's log-likelihood ratio per word, turned
into a probability on the labelled documents, is its score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from bobina.llm.corpus import read_documents, read_labels, staged
from bobina.llm.samples import fit_logistic, labelled, remainder
from bobina.llm.words import slices, words_of

DISCOUNT = 0.75
# Class probabilities that differ by a smaller factor fall back to the shared distribution (pruning
# by relative entropy): common words would otherwise tell the classes' languages and topics apart.
LEAST_RATIO = 2.0
# The log-likelihood ratio (G2) that a word as common in both classes exceeds once in a hundred times.
LEAST_EVIDENCE = 6.63
STEPS = 200


def word_counts(texts: DataFrame) -> DataFrame:
    """word (hash), toxic, ordinary (occurrences), docs and toxic_docs over all rows of (text, label)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 8 << 20):
                words = words_of(part.column("text"), fold=True)
                doc, toxic = words.doc, part.column("label").to_numpy() == 1
                order = np.lexsort((doc, words.hashes))
                word, doc = words.hashes[order], doc[order]
                begins = np.append(True, word[1:] != word[:-1])[:len(word)]
                new_doc = begins | np.append(True, doc[1:] != doc[:-1])[:len(word)]
                at = np.flatnonzero(begins)
                if not len(at):
                    continue
                sums = [np.add.reduceat(x.astype(np.int64), at) for x in
                        (toxic[doc], ~toxic[doc], new_doc, new_doc & toxic[doc])]
                yield pa.record_batch([pa.array(word[at].view(np.int64)), *map(pa.array, sums)],
                                      ["word", "toxic", "ordinary", "docs", "toxic_docs"])

    columns = ["toxic", "ordinary", "docs", "toxic_docs"]
    found = texts.select("text", "label").mapInArrow(run, "word long, toxic long, ordinary long, docs long, toxic_docs long")
    return found.groupBy("word").agg(*[F.sum(c).alias(c) for c in columns])


def word_ratios(counts: DataFrame, toxic_docs: int, ordinary_docs: int) -> DataFrame:
    """Add ``ratio``, log P(word | toxic) - log P(word | ordinary), 0 where the classes hardly differ.

    ``toxic_docs`` and ``ordinary_docs`` are the numbers of documents that were counted.
    """
    total = counts.agg(*[F.coalesce(F.sum(x), F.lit(0)).alias(n) for n, x in {
        "toxic": F.col("toxic"), "ordinary": F.col("ordinary"), "docs": F.col("docs"),
        "toxic_types": (F.col("toxic") > 0).cast("long"), "ordinary_types": (F.col("ordinary") > 0).cast("long"),
    }.items()]).first()

    def chance(n: str, all_n: int, types: int) -> Column:
        shared = F.col("docs") * (DISCOUNT * types / max(total.docs, 1))
        return (F.greatest(F.col(n) - DISCOUNT, F.lit(0.0)) + shared) / max(all_n, 1) + 1e-12

    def surprise(n: Column, of: Column, share: float) -> Column:
        return F.when(n > 0, n * (F.log(n) - F.log(of * share))).otherwise(0.0)

    all_docs = max(toxic_docs + ordinary_docs, 1)
    evidence = F.lit(0.0)
    for n, size in ((F.col("toxic_docs"), toxic_docs), (F.col("docs") - F.col("toxic_docs"), ordinary_docs)):
        evidence += surprise(n, F.col("docs"), size / all_docs) + surprise(size - n, all_docs - F.col("docs"), size / all_docs)
    ratio = F.log(chance("toxic", total.toxic, total.toxic_types)) - F.log(chance("ordinary", total.ordinary, total.ordinary_types))
    return counts.withColumn("ratio", F.when((F.abs(ratio) >= LEAST_RATIO) & (2 * evidence >= LEAST_EVIDENCE), ratio).otherwise(0.0))


def common_and_rare(ratios: DataFrame, max_words: int) -> tuple[DataFrame, DataFrame | None]:
    """The words that every task loads, ``max_words`` at most, and the others that have a ratio.

    If not all words with a ratio fit, those in most documents are loaded, with or without a ratio,
    so that only rare words of the texts are left to look up.
    """
    telling = ratios.where("ratio <> 0")
    if telling.count() <= max_words:
        return telling, None
    sizes = ratios.groupBy("docs").count().toPandas().sort_values("docs", ascending=False)
    least = int(sizes["docs"][sizes["count"].cumsum() <= max_words].min() if sizes["count"].iloc[0] <= max_words else sizes["docs"].iloc[0] + 1)
    return ratios.where(F.col("docs") >= least), telling.where(F.col("docs") < least)


def mean_ratios(docs: DataFrame, ratios: DataFrame, max_words: int) -> DataFrame:
    """Replace ``text`` by ``ratio``, the mean over its words; 0 for texts without words."""
    common, rare = common_and_rare(ratios, max_words)
    table = common.select("word", "ratio").toPandas()
    words, values = table["word"].to_numpy(np.int64).view(np.uint64), table["ratio"].to_numpy(float)
    order = np.argsort(words)
    words, values = words[order], values[order]
    look_up = rare is not None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = words_of(part.column("text"), fold=True)
                at = np.searchsorted(words, found.hashes).clip(0, max(len(words) - 1, 0))
                known = words[at] == found.hashes if len(words) else np.zeros(len(at), bool)
                value = np.where(known, values[at], 0) if len(words) else np.zeros(len(at))
                total = np.concatenate([[0], np.cumsum(value)])
                size = np.maximum(np.diff(found.first), 1)
                others = ~known & look_up
                ends = np.concatenate([[0], np.cumsum(others)])[found.first].astype(np.int32)
                others = pa.ListArray.from_arrays(pa.array(ends), pa.array(found.hashes[others].view(np.int64)))
                kept = part.drop_columns(["text"])
                yield pa.record_batch([*kept.columns, pa.array(np.diff(total[found.first]) / size), pa.array(size), others],
                                      [*kept.schema.names, "ratio", "size", "others"])

    kept = StructType([f for f in docs.schema if f.name != "text"])
    names = [*kept.names, "ratio"]
    found = docs.mapInArrow(run, kept.add("ratio", "double").add("size", "long").add("others", ArrayType(LongType())))
    if not look_up:
        return found.select(names)
    found = staged(found.withColumn("row", F.monotonically_increasing_id()), "toxic-rows")
    more = found.select("row", F.explode("others").alias("word")).join(rare.select("word", F.col("ratio").alias("value")), "word")
    found = found.join(more.groupBy("row").agg(F.sum("value").alias("more")), "row", "left")
    return found.withColumn("ratio", F.col("ratio") + F.coalesce("more", F.lit(0.0)) / F.col("size")).select(names)


def score_toxicity(docs: DataFrame, labels: DataFrame, learns, max_words: int = 1_000_000) -> DataFrame:
    """Score every whole text: doc_id, learns, score (0 to 1) and predicted (1 from 0.5 on).

    ``learns`` is a condition on ``docs`` for the rows whose labels are used. NULL and empty texts
    get the score of a text whose words say nothing. With labels of one kind only, all texts get that
    kind; without any, none is toxic.
    Up to ``max_words`` words of the model are held in memory, the others are joined.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(learns, F.lit(False)).alias("learns"), "text")
    counts = staged(word_counts(labelled(rows, labels, "toxic")), "word-counts")
    sizes = {r.label: r["count"] for r in labelled(rows.drop("text"), labels, "toxic").groupBy("label").count().collect()}
    ratios = word_ratios(counts, sizes.get(1, 0), sizes.get(0, 0))
    scored = staged(mean_ratios(rows, ratios, max_words), "toxic-ratios")
    # The labelled rows in steps of a 200th, so at most a few thousand rows whatever the corpus.
    step = F.round(F.col("ratio") * STEPS).cast("long")
    points = labelled(scored, labels, "toxic").groupBy(step.alias("step"), "label").count().toPandas()
    if points["label"].nunique() < 2:
        slope, intercept = 0.0, 5.0 if (points["label"] == 1).any() else -5.0
    else:
        slope, intercept = fit_logistic(*(points[c].to_numpy(float) / d for c, d in (("step", STEPS), ("label", 1), ("count", 1))))
    score = 1 / (1 + F.exp(-(F.col("ratio") * slope + intercept)))
    return scored.select("doc_id", "learns", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; a fifth of them is held out of learning."""
    fold = remainder(F.col("doc_id"), 5)
    scored = score_toxicity(read_documents(spark, folder), read_labels(spark, folder), fold != 0)
    held = F.coalesce(remainder(F.col("doc_id"), 5) == 0, F.lit(False))
    return scored.select("doc_id", held.alias("held_out"), "score", "predicted")
