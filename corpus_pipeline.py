"""Turn the documents table into packed training sequences.

Each stage is a function of (spark, docs, folder) whose result is written before the next one reads
it. All but the last return the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bobina.llm.corpus import read_documents, staged
from bobina.llm.language import UNDETERMINED, learn_languages, predict_languages
from bobina.llm.mixing import taken_words
from bobina.llm.near_duplicates import near_duplicates
from bobina.llm.packing import pack_documents
from bobina.llm.passages import remove_passages
from bobina.llm.tokens import default_tokenizer

WITHOUT_ID = -(1 << 63)
KEY = ["key_id", "key_hash"]


def key(text_hash: Column) -> list[Column]:
    """What tells documents apart: doc_id, and a hash of the text for repeated ids."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(WITHOUT_ID)).alias(KEY[0]), text_hash.alias(KEY[1])]


def whole_rows(docs: DataFrame, text_hash: Column) -> DataFrame:
    """Every row as one ``document``, so that no column's name can clash, beside its key."""
    return docs.select(F.struct(*docs.columns).alias("document"), *key(text_hash))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no language can be told: those without text or without letters."""
    languages, model = learn_languages(docs)
    whole = docs.select(F.struct(*docs.columns).alias("document"), "text")
    return predict_languages(whole, languages, model).where(F.col("lang_pred") != UNDETERMINED).select("document.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every near-duplicate group."""
    groups = near_duplicates(docs).select("class_key", F.col("doc_id").isNull().alias("without_id"), *key(F.col("text_hash")))
    first = groups.groupBy("class_key").agg(F.min(F.struct("without_id", *KEY)).alias("first")).select("first.*").drop("without_id")
    rows = whole_rows(docs, F.xxhash64(F.coalesce("text", F.lit(""))))
    return rows.join(first, KEY).dropDuplicates(KEY).select("document.*")


def without_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that an earlier document has, and documents of which nothing is left."""
    left = remove_passages(docs, whole_characters=True).where("length(kept) > 0 or size(spans) = 0")
    left = left.select(F.col("kept").cast("string").alias("kept"), *key(F.col("text_hash"))).dropDuplicates(KEY)
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    rows = whole_rows(docs, F.xxhash64("text")).join(left, KEY)
    return rows.select(*[(new[c] if c in new else F.col("document")[c]).alias(c) for c in docs.columns])


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop whole documents so that the sources reach their shares of the mix."""
    taken = taken_words(docs).select("taken", "size", *key(F.col("text_hash"))).groupBy(*KEY).agg(
        F.round(F.try_divide(F.sum("taken"), F.sum("size"))).cast("int").alias("copies"))
    rows = whole_rows(docs, F.xxhash64("text")).join(taken.where("copies > 0"), KEY)
    return rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 2048 ids."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("passages", without_passages),
    ("mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"corpus-{name}")
    return docs
