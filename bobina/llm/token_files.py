"""Token files: the ids of a corpus in document order, in one to four bytes each.

Frequent ids get small ranks, so most take one byte. A block holds consecutive documents: their
ids' ranks as bytes without gaps, and separate control bytes that tell the width of four ranks
each. A folder of token files has the tables ``blocks`` (in ascending document order, one file
after the other), ``vocabulary`` (rank to id) and ``files`` (ids before each file).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bobina.llm.corpus import read_documents, staged
from bobina.llm.tokens import default_tokenizer, encoded, encoder
from bobina.llm.words import binaries, slices
from bobina.session import run_folder

BLOCK_BYTES = 1 << 19
WIDTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1
BLOCK = ("file int, block int, start_in_file long, n_tokens long, doc_ids array<long>, lengths array<long>, "
         "control binary, data binary")


def pack_ranks(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes and data bytes of ranks below 2**32."""
    widths = 1 + (ranks > 0xFF).astype(np.int64) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[:len(ranks)] = widths - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    used = np.arange(4) < widths[:, None]
    return control, ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[used]


def unpack_ranks(control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ranks that ``pack_ranks`` packed."""
    widths = WIDTHS[control].reshape(-1)[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < widths[:, None]] = data
    return out.view("<u4").reshape(-1)


def tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Per document: doc_id, a hash of the text to order repeated ids by, and its ids with the end id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, offsets in encoded(batches, "text", tokenizer):
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch([part.column("doc_id"), part.column("tie"), binaries(ids, offsets)],
                                  ["doc_id", "tie", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("tie"), "text")
    return rows.mapInArrow(run, "doc_id long, tie long, ids binary")


def id_counts(tokens: DataFrame, dtype: np.dtype) -> DataFrame:
    """How often each id occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for part in slices(batch, "ids"):
                more = np.bincount(np.frombuffer(b"".join(part.column("ids").to_pylist()), dtype))
                counts = np.pad(counts, (0, max(0, len(more) - len(counts))))
                counts[:len(more)] += more
        ids = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(ids), pa.array(counts[ids])], ["id", "n"])

    return tokens.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode every whole text, append ``end_id`` and write the ids to ``path`` by ascending doc_id.

    NULL and empty texts give the end id alone. Rows without doc_id come first; rows with the same
    doc_id all stay, in the order of a hash of their texts.
    """
    spark = docs.sparkSession
    dtype = encoder(tokenizer).dtype
    tokens = staged(tokenized(docs, tokenizer, end_id), "tokens")
    # At most one row for each id of the vocabulary.
    by_rank = [row.id for row in id_counts(tokens, dtype).orderBy(F.desc("n"), "id").collect()]
    ranks = np.zeros(max(by_rank, default=0) + 1, np.uint32)
    ranks[by_rank] = np.arange(len(by_rank))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, block, start = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for part in slices(batch, "ids", BLOCK_BYTES):
                ids = part.column("ids").to_pylist()
                control, data = pack_ranks(ranks[np.frombuffer(b"".join(ids), dtype)])
                lengths = [len(x) // dtype.itemsize for x in ids]
                yield pa.RecordBatch.from_pylist([{
                    "file": file, "block": block, "start_in_file": start, "n_tokens": sum(lengths),
                    "doc_ids": part.column("doc_id").to_pylist(), "lengths": lengths,
                    "control": control.tobytes(), "data": data.tobytes()}], schema)
                block, start = block + 1, start + sum(lengths)

    schema = pa.schema([("file", pa.int32()), ("block", pa.int32()), ("start_in_file", pa.int64()),
                        ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("control", pa.binary()), ("data", pa.binary())])
    ordered = tokens.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    ordered.mapInArrow(run, BLOCK).write.parquet(f"{path}/blocks")
    spark.createDataFrame(list(enumerate(by_rank)), "rank long, id long").coalesce(1).write.parquet(f"{path}/vocabulary")
    totals = spark.read.parquet(f"{path}/blocks").groupBy("file").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    totals.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")).write.parquet(f"{path}/files")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files: doc_id, start (ids of all documents before), n_tokens and ids, which are
    little-endian unsigned 32-bit integers."""
    by_rank = spark.read.parquet(f"{path}/vocabulary").orderBy("rank").toPandas()["id"].to_numpy("<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                get = {name: batch.column(name)[row] for name in batch.schema.names}
                control, data = (np.frombuffer(get[name].as_py(), np.uint8) for name in ("control", "data"))
                ids = by_rank[unpack_ranks(control, data, get["n_tokens"].as_py())]
                lengths = get["lengths"].values.to_numpy()
                offsets = np.concatenate([[0], np.cumsum(lengths)])
                start = pa.array(offsets[:-1] + get["start"].as_py() + get["start_in_file"].as_py())
                yield pa.record_batch([get["doc_ids"].values, start, pa.array(lengths), binaries(ids, offsets)],
                                      ["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.parquet(f"{path}/blocks").join(spark.read.parquet(f"{path}/files"), "file")
    return blocks.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as token files and read them back: each one's place, length and checksum."""
    path = run_folder(spark, "token-files")
    write_token_files(read_documents(spark, folder), path, default_tokenizer())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
