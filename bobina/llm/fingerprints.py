"""Document fingerprints: one-permutation MinHash with packed low-order bits.

Every run of five words is hashed once; the hash's upper bits choose one of 256 bins, and each bin
keeps its smallest hash. Empty bins borrow from a filled one, tried in an order that is fixed for
each bin (optimal densification). The lowest four bits of each bin make the fingerprint. The share
of equal bins, corrected for chance agreement of four bits, estimates the share of common runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bobina.llm.corpus import read_documents
from bobina.llm.words import SLICE_BYTES, mix, shingles, words_of

BINS = 256
CHANCE = 1 / 16
FIRST_ID = -(1 << 63)


@lru_cache(maxsize=1)
def donors() -> np.ndarray:
    """Row a holds, for every bin, the bin that it tries to borrow from in attempt a."""
    return np.argsort(mix(np.arange(BINS * BINS, dtype=np.uint64) + np.uint64(1)).reshape(BINS, BINS), 0)


def fingerprints(texts: pa.Array) -> np.ndarray:
    """128 packed bytes for each text; all zero for texts without words."""
    bits = low_bits(*shingles(words_of(texts)))
    return bits[:, ::2] << 4 | bits[:, 1::2]


def low_bits(found: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The four low-order bits of every bin, for sets of hashes that stand one after the other."""
    n = len(first) - 1
    doc = np.repeat(np.arange(n), np.diff(first))
    empty = np.uint64((1 << 64) - 1)
    bins = np.full(n * BINS, empty)
    np.minimum.at(bins, doc * BINS + (found >> np.uint64(56)).astype(np.int64), found & np.uint64((1 << 56) - 1))
    bins = bins.reshape(-1, BINS)
    filled = bins != empty
    row, column = np.nonzero(~filled & filled.any(1)[:, None])
    out = bins.copy()
    for attempt in donors():
        if not len(row):
            break
        donor = attempt[column]
        got = filled[row, donor]
        out[row[got], column[got]] = bins[row[got], donor[got]]
        row, column = row[~got], column[~got]
    # Each bin hashes anew, so that bins with one borrowed value don't agree by chance together.
    bits = (mix(out ^ mix(np.arange(BINS, dtype=np.uint64))) & np.uint64(15)).astype(np.uint8)
    bits[~filled.any(1)] = 0
    return bits


def likeness(a: np.ndarray, b: np.ndarray, a_words: np.ndarray, b_words: np.ndarray) -> np.ndarray:
    """Estimated share of common five-word runs; ``*_words`` tell which texts have words at all."""
    differ = a ^ b
    equal = ((differ & 0xF0 == 0).sum(1) + (differ & 0x0F == 0).sum(1)) / BINS
    return np.where(a_words & b_words, ((equal - CHANCE) / (1 - CHANCE)).clip(0, 1), a_words == b_words).astype(float)


def with_next(docs: DataFrame) -> DataFrame:
    """Deal documents by ascending doc_id into consecutive groups; each group ends with a copy, marked
    ``guest``, of the document that follows it (after the last: the first).

    The texts move once. Rows without doc_id come first, rows with the same doc_id in the order of
    a hash of their texts.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(FIRST_ID)).alias("id"), "text")
    n = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    # n bounds, and below one id for each group.
    cuts = rows.select(F.percentile_approx("id", [k / n for k in range(1, n)], 10_000)).first()[0] if n > 1 else []
    cuts = sorted(set(cuts or []))
    group = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col("id"))) if cuts else F.lit(0)
    leaders = sorted((r.id, r.group) for r in rows.groupBy(group.alias("group")).agg(F.min("id").alias("id")).collect())
    own = F.struct(group.alias("group"), F.lit(False).alias("guest"))
    if not leaders:
        return rows.select("id", "text", own.alias("to")).select("id", "text", "to.*")
    before = F.create_map(*[F.lit(x) for k, (first, _) in enumerate(leaders) for x in (first, leaders[k - 1][1])])
    guest = F.struct(before[F.col("id")].alias("group"), F.lit(True).alias("guest"))
    leads = F.col("id").isin([first for first, _ in leaders])
    dealt = rows.select("id", "text", F.explode(F.when(leads, F.array(own, guest)).otherwise(F.array(own))).alias("to"))
    return (dealt.select("id", "text", "to.*").repartition("group")
            .sortWithinPartitions("group", "guest", "id", F.xxhash64("text")))


def edited(text: str, following: str) -> str:
    """The text with its second half replaced by as much of the beginning of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every whole text and of its edited version, which takes its second half from
    the next document; with their likeness, and that to the next document.

    NULL is an empty text. Texts without words have the fingerprint of zeros; they are like each
    other (1) and unlike all others (0).
    """
    columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def results(rows: list[tuple]) -> pa.RecordBatch:
        """For all rows but the last, which only follows."""
        texts = [row[1] for row in rows]
        changed = [edited(text, following) for text, following in zip(texts, texts[1:])]
        prints = fingerprints(pa.array(texts + changed, pa.string()))
        has = np.array([bool(text.strip(" \t\n\v\f\r")) for text in texts + changed])
        n = len(changed)
        keep = np.array([not row[2] for row in rows[:-1]], bool)
        own, follow, new = slice(0, n), slice(1, n + 1), slice(n + 1, None)
        arrays = [pa.array([None if row[0] == FIRST_ID else row[0] for row in rows[:-1]], pa.int64()),
                  pa.array([len(text) for text in texts[:-1]], pa.int64()),
                  pa.array([hashlib.sha256(text.encode()).hexdigest() for text in changed], pa.string()),
                  pa.array([x.tobytes().hex() for x in prints[own]], pa.string()),
                  pa.array([x.tobytes().hex() for x in prints[new]], pa.string()),
                  pa.array(likeness(prints[own], prints[new], has[own], has[new])),
                  pa.array(likeness(prints[own], prints[follow], has[own], has[follow]))]
        return pa.record_batch(arrays, columns).filter(pa.array(keep))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for doc_id, text, guest in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "guest"))):
                if guest and rows and rows[-1][2]:
                    continue  # repeated rows of the document that follows
                rows.append((doc_id, text or "", guest))
                size += len(rows[-1][1])
                if size > SLICE_BYTES and len(rows) > 1:
                    yield results(rows)
                    rows, size = rows[-1:], 0
        if len(rows) > 1:
            yield results(rows)

    return with_next(docs).select("id", "text", "guest").mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint all documents and estimate their likeness to edited texts and neighbours."""
    return fingerprint_documents(read_documents(spark, folder))
