"""Pack documents into training sequences of one capacity by harmonic classes.

A class holds pieces of length ``capacity // k``, of which exactly ``k`` fill a sequence. Documents
are cut greedily at the largest such lengths: a few cuts each, and every sequence of a class is
full but for a remainder below ``capacity ** 0.5``. Each task numbers its own pieces per class, and
only the tasks' piece counts are added up, so tasks fill sequences without exchanging documents.
Fewer than ``k`` pieces stay over in each class; together they fill the last sequences end to end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bobina.llm.corpus import read_documents, staged
from bobina.llm.tokens import default_tokenizer, encoded
from bobina.llm.words import binaries
from bobina.operators.joins import join_small

PIECE = "doc_id long, start long, length long, doc_tokens long, task int, rank long, ids binary"


def class_lengths(capacity: int) -> np.ndarray:
    """The distinct values of ``capacity // k``, ascending."""
    return np.unique(capacity // np.arange(1, capacity + 1))


def cut(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut documents of these lengths: the document of each piece and its length, in text order."""
    allowed = class_lengths(capacity)
    whole = lengths // capacity
    docs, sizes, order = [np.repeat(np.arange(len(lengths)), whole)], [np.full(whole.sum(), capacity)], [np.zeros(whole.sum(), int)]
    left, turn = lengths % capacity, 0
    while left.any():
        turn += 1
        open_docs = np.flatnonzero(left)
        size = allowed[np.searchsorted(allowed, left[open_docs], "right") - 1]
        left[open_docs] -= size
        docs, sizes, order = [*docs, open_docs], [*sizes, size], [*order, np.full(len(size), turn)]
    docs, sizes, order = map(np.concatenate, (docs, sizes, order))
    by = np.lexsort((order, docs))
    return docs[by], sizes[by]


def rank_within(values: np.ndarray) -> np.ndarray:
    """For each element the number of equal ones before it."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    begins = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])
    out = np.empty(len(values), np.int64)
    out[order] = np.arange(len(values)) - np.repeat(begins, np.diff(np.append(begins, len(values))))
    return out


def pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Encode and cut every document; ``rank`` numbers the pieces of a length within a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for part, ids, offsets in encoded(batches, "text", tokenizer):
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            lengths = np.diff(offsets) + 1
            doc, size = cut(lengths, capacity)
            at = np.concatenate([[0], np.cumsum(size)])
            rank = rank_within(size) + seen[size]
            seen += np.bincount(size, minlength=len(seen))
            start = at[:-1] - np.concatenate([[0], np.cumsum(lengths)])[doc]
            yield pa.record_batch(
                [part.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(size), pa.array(lengths[doc]),
                 pa.array(np.full(len(doc), task, np.int32)), pa.array(rank), binaries(ids, at)],
                [name.split()[0] for name in PIECE.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECE)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack every document, encoded and ended by ``end_id``, into sequences of ``capacity`` ids.

    Returns one row per piece: doc_id, start (the document's ids before it), length, doc_tokens,
    sequence_id, offset in the sequence and ids (little-endian unsigned 32-bit integers). NULL and
    empty texts are the end id alone; repeated rows are packed one by one. At most the last
    sequence has much padding.
    """
    spark = docs.sparkSession
    cut_up = staged(pieces(docs, tokenizer, capacity, end_id), "pieces")
    counts = cut_up.groupBy("task", "length").count()
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = staged(counts.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))), "piece-counts")
    # One row for each class, about twice the square root of the capacity.
    classes, sequences, loose = [], 0, 0
    for row in tasks.groupBy("length").agg(F.sum("count").alias("n")).orderBy(F.desc("length")).collect():
        fill = capacity // row.length
        classes.append((row.length, fill, row.n // fill, sequences, loose))
        sequences, loose = sequences + row.n // fill, loose + row.n % fill * row.length
    classes = spark.createDataFrame(classes, "length long, fill long, full long, first long, loose long")
    plan = tasks.select("task", "length", "before").join(F.broadcast(classes), "length")
    placed = join_small(cut_up, plan, ["task", "length"], "inner").withColumn("rank", F.col("rank") + F.col("before"))
    over = F.col("rank") - F.col("full") * F.col("fill")
    at = F.when(over < 0, F.col("rank") % F.col("fill") * F.col("length")).otherwise(
        (F.col("loose") + over * F.col("length")) % capacity)
    sequence = F.when(over < 0, F.col("first") + F.floor(F.col("rank") / F.col("fill"))).otherwise(
        sequences + F.floor((F.col("loose") + over * F.col("length")) / capacity))
    placed = placed.select("*", sequence.cast("long").alias("sequence_id"), at.alias("offset"))
    # A piece left over may reach into the next sequence: it is cut there.
    fits = F.least(F.col("length"), capacity - F.col("offset"))
    part = lambda skip, n, seq, to: F.struct(
        (F.col("start") + skip).alias("start"), n.alias("length"), seq.alias("sequence_id"), to.alias("offset"),
        F.substring(F.col("ids"), (skip * 4 + 1).cast("int"), (n * 4).cast("int")).alias("ids"))
    whole = F.struct("start", "length", "sequence_id", "offset", "ids")
    both = F.array(part(F.lit(0), fits, F.col("sequence_id"), F.col("offset")),
                   part(fits, F.col("length") - fits, F.col("sequence_id") + 1, F.lit(0).cast("long")))
    placed = placed.select("doc_id", "doc_tokens", F.explode(
        F.when(fits < F.col("length"), both).otherwise(F.array(whole))).alias("piece"))
    return placed.select("doc_id", "piece.start", "piece.length", "doc_tokens", "piece.sequence_id",
                         "piece.offset", "piece.ids")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the documents into sequences of 2048 ids: each piece's place and checksum."""
    packed = pack_documents(read_documents(spark, folder), default_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
