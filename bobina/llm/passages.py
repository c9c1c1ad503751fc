"""Remove passages that an earlier document already has, by a distributed suffix sort.

A string of ``WINDOW`` bytes that also starts in a document with a smaller doc_id is removed. Only
suffixes at anchors are sorted: the position of the smallest hash among a string's ``GRAM``-byte
runs, which is the same place in every copy of the string. Texts are kept in blocks.

1. Every block sends the short hashes of its anchors; anchors that occur in one document alone end here.
2. Every block sorts its other suffixes, each with the bytes before it, and sends them front-coded:
   the length of the prefix shared with the suffix before, and the rest.
3. One task per bucket of hashes merges the runs with a loser tree. It compares common-prefix
   lengths first and bytes only from there on, and yields the lengths for the merged order too.
4. With these, strings that contain the anchor at the same place are grouped, and the spans with an
   earlier copy go back to their blocks.

Equal suffixes travel once per block, so many copies of a passage don't meet in one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bobina.llm.corpus import read_documents, staged
from bobina.llm.words import mix, powers, slices, utf8
from bobina.session import run_folder

WINDOW, GRAM = 50, 24
BEFORE = WINDOW - GRAM  # the bytes of a string that may come before its anchor
WIDTH = WINDOW + BEFORE
BLOCK_BYTES = 6 << 20
BUCKET_BYTES = 16 << 20
PART = 1 << 20
PAD = 0xFF  # in no UTF-8 text
FIRST_ID = -(1 << 63)


def sliding(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``width`` neighbours, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = pick(x[:-step], x[step:])
        done += step
    return x


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all anchors in texts that stand one after the other."""
    places, hashes = [], []
    span = BEFORE + 1
    for at in range(0, len(data), PART):
        low, high = max(0, at - WINDOW), min(len(data), at + PART + 2 * WINDOW)
        part = data[low:high]
        if len(part) < WINDOW:
            continue
        up, down = powers(PART + 4 * WINDOW)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part + np.uint64(1)) * up[:len(part)], out=total[1:])
        found = mix((total[GRAM:] - total[:-GRAM]) * down[:len(part) - GRAM + 1])
        least = sliding(found, span, np.minimum)
        edge = np.zeros(span - 1, np.uint64)
        is_anchor = sliding(np.concatenate([edge, least, edge]), span, np.maximum) == found
        place = np.flatnonzero(is_anchor) + low
        keep = (place >= at) & (place < at + PART)
        places.append(place[keep])
        hashes.append(found[place[keep] - low])
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    places, hashes = np.concatenate(places), np.concatenate(hashes)
    doc = np.searchsorted(offsets, places, "right") - 1
    inside = (places + GRAM <= offsets[doc + 1]) & (offsets[doc + 1] - offsets[doc] >= WINDOW)
    return places[inside], hashes[inside]


def keys_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and 32 further bits of each hash in one integer."""
    return (hashes % np.uint64(buckets)) << np.uint64(32) | hashes >> np.uint64(32)


def repeated_values(runs: list[np.ndarray]) -> list[np.ndarray]:
    """The distinct values of each run that occur more than once in all runs together."""
    _, number, n = np.unique(np.concatenate(runs), return_inverse=True, return_counts=True)
    again = np.split(n[number] > 1, np.cumsum([len(run) for run in runs])[:-1])
    return [np.unique(run[chosen]) for run, chosen in zip(runs, again)]


def encode_run(rows: np.ndarray) -> tuple[bytes, bytes]:
    """Front-code sorted rows: prefix lengths shared with the row before, and all remaining bytes."""
    shared = np.zeros(len(rows), np.uint8)
    differ = rows[1:] != rows[:-1]
    shared[1:] = np.where(differ.any(1), differ.argmax(1), WIDTH)
    return shared.tobytes(), rows[np.arange(WIDTH) >= shared[:, None]].tobytes()


def decode_run(shared: bytes, rest: bytes) -> np.ndarray:
    shared = np.frombuffer(shared, np.uint8)
    known = np.arange(WIDTH) >= shared[:, None]
    rows = np.zeros(known.shape, np.uint8)
    rows[known] = np.frombuffer(rest, np.uint8)
    source = np.maximum.accumulate(np.where(known, np.arange(len(rows))[:, None], 0), 0)
    return rows[source, np.arange(WIDTH)]


def merge_runs(runs: list[np.ndarray], shared: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs with a loser tree.

    Returns the merged order, as rows of all runs put together, and the prefix length that each row
    shares with the one before it. Every player knows the prefix it shares with the last winner:
    the longer prefix wins unseen, and equal ones are compared from there on.
    """
    k = 1 << (len(runs) - 1).bit_length()
    texts = [[row.tobytes() for row in run] for run in runs] + [[]] * (k - len(runs))
    base = np.cumsum([0, *map(len, texts)]).tolist()
    at, current = [0] * k, [text[0] if text else None for text in texts]
    common = [0] * k
    losers = [0] * k

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows the prefix it shares with the winner."""
        x, y = current[a], current[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if common[a] != common[b]:
            return (a, b) if common[a] > common[b] else (b, a)
        skip = common[a]
        differ = int.from_bytes(x[skip:], "big") ^ int.from_bytes(y[skip:], "big")
        same = WIDTH - (differ.bit_length() + 7) // 8
        a, b = (a, b) if x <= y else (b, a)
        common[b] = same
        return a, b

    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    top, order, lengths = winners[1] if k > 1 else 0, [], []
    while current[top] is not None:
        order.append(base[top] + at[top])
        lengths.append(common[top])
        at[top] += 1
        if at[top] < len(texts[top]):
            current[top], common[top] = texts[top][at[top]], shared[top][at[top]]
        else:
            current[top] = None
        node = (top + k) // 2
        while node:
            top, losers[node] = play(top, losers[node])
            node //= 2
    return np.array(order, np.int64), np.array(lengths, np.int64)


def earlier_copies(rows: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted suffixes with the smallest doc_id of each: the least and the greatest number of
    bytes before the anchor with which its string has a copy in an earlier document (-1: none)."""
    left, right = rows[:, WINDOW:], (rows[:, :WINDOW] != PAD).sum(1)
    n_left = (left != PAD).sum(1)
    least, most = np.full(len(rows), -1), np.full(len(rows), -1)
    before = np.zeros(len(rows), np.uint64)
    for lead in range(BEFORE + 1):
        if lead:
            before = mix(before + left[:, lead - 1] + np.uint64(1))
        group = np.cumsum(lengths < WINDOW - lead).astype(np.uint64)
        valid = np.flatnonzero((n_left >= lead) & (right >= WINDOW - lead))
        if len(valid) < 2:
            continue
        key = mix(mix(group[valid]) + np.uint64(3) * before[valid])
        order = np.argsort(key)
        key = key[order]
        begins = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        first = np.repeat(np.minimum.reduceat(ids[valid][order], begins), np.diff(np.append(begins, len(key))))
        found = valid[order][first < ids[valid][order]]
        most[found] = lead
        least[found] = np.where(least[found] < 0, lead, least[found])
    return least, most


def text_blocks(docs: DataFrame) -> DataFrame:
    """Consecutive documents in blocks, stored in buckets so that joins on the block move no text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", BLOCK_BYTES):
                texts = part.column("text").fill_null("").cast(pa.binary())
                whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                yield pa.record_batch([pa.array([block]), pa.array([part.get_total_buffer_size()]), whole(part.column("doc_id")),
                                       whole(part.column("text_hash")), whole(texts)], ["block", "size", "doc_ids", "hashes", "texts"])
                block += 1

    spark = docs.sparkSession
    name = f"text_blocks_{uuid.uuid4().hex}"
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        run, "block long, size long, doc_ids array<long>, hashes array<long>, texts array<binary>")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (rows.write.option("path", run_folder(spark, "text-blocks")).option("compression", "zstd")
     .bucketBy(n, "block").saveAsTable(name))
    return spark.table(name)


def block_texts(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, offsets and doc_ids of a block."""
    offsets = np.cumsum([0, *map(len, row["texts"])])
    ids = np.array([FIRST_ID if x is None else x for x in row["doc_ids"]], np.int64)
    return np.frombuffer(b"".join(row["texts"]), np.uint8), offsets, ids


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


def whole_characters_gone(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """``gone``, with all bytes of every character that has lost one."""
    begins = np.flatnonzero((data & 0xC0) != 0x80)
    if not len(begins):
        return gone
    return np.repeat(np.logical_or.reduceat(gone, begins), np.diff(np.append(begins, len(data))))


def remove_passages(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Remove every byte that a ``WINDOW``-byte string covers which also starts in a document with a
    smaller doc_id.

    Returns doc_id, text_hash (xxhash64 of the text as it was), n_bytes, kept (the other bytes) and
    spans (start and end of every removed run). A run may begin or end within a character; with
    ``whole_characters`` the rest of such characters goes too, so ``kept`` is a text. NULL is an empty text, rows without doc_id count
    as the first, and rows with the same doc_id are no copies of each other.
    """
    blocks = text_blocks(docs)
    size = blocks.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    # A bucket gets some 4 bytes of hash from every 14 bytes of text.
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // (4 * BUCKET_BYTES))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            data, offsets, ids = block_texts(row)
            place, hashes = anchors(data, offsets)
            key, doc = keys_of(hashes, buckets), ids[np.searchsorted(offsets, place, "right") - 1]
            order = np.lexsort((doc, key))
            key, doc = key[order], doc[order]
            # Once for a document's anchor, twice for one of several documents.
            first = np.append(True, key[1:] != key[:-1])[:len(key)]
            second = ~first & np.append(True, doc[1:] != doc[:-1])[:len(key)]
            key = key[first | second]
            yield from by_bucket(row["block"], key >> np.uint64(32), [key.astype(np.uint32)], ["hashes"])

    def by_bucket(block: int, bucket: np.ndarray, values: list[np.ndarray], names: list[str]) -> Iterator[pa.RecordBatch]:
        """One row of bytes for every bucket; ``bucket`` is sorted."""
        begins = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[:len(bucket)])
        ends = np.append(begins[1:], len(bucket))
        if len(begins):
            cut = [pa.array([v[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary()) for v in values]
            yield pa.record_batch([pa.array(bucket[begins].astype(np.int64)), pa.array(np.full(len(begins), block)), *cut],
                                  ["bucket", "block", *names])

    def repeated(group: pd.DataFrame) -> pd.DataFrame:
        found = repeated_values([np.frombuffer(x, np.uint32) for x in group["hashes"]])
        lead = np.uint64(group["bucket"].iat[0]) << np.uint64(32)
        kept = [x.astype(np.uint64) | lead for x in found]
        return pd.DataFrame({"block": group["block"], "keys": [x.tobytes() for x in kept]})

    shared = (blocks.select("block", "doc_ids", "texts").mapInArrow(hashed, "bucket long, block long, hashes binary")
              .groupBy("bucket").applyInPandas(repeated, "block long, keys binary").where(F.length("keys") > 0))

    def sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            data, offsets, ids = block_texts(row)
            place, hashes = anchors(data, offsets)
            key = keys_of(hashes, buckets)
            again = np.isin(key, np.frombuffer(b"".join(row["keys"]), np.uint64))
            place, bucket = place[again], key[again] >> np.uint64(32)
            by = np.argsort(bucket, kind="stable")
            place, bucket = place[by], bucket[by]
            doc = np.searchsorted(offsets, place, "right") - 1
            begins = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[:len(bucket)])
            # The suffix, then the bytes before it from right to left.
            reach = np.concatenate([np.arange(WINDOW), -1 - np.arange(BEFORE)])
            out = []
            for a, b in zip(begins, np.append(begins[1:], len(bucket))):
                at = place[a:b, None] + reach
                inside = (at >= offsets[doc[a:b], None]) & (at < offsets[doc[a:b] + 1, None])
                # One more than each byte: numpy's strings would lose zeros at their end.
                rows = np.where(inside, data[at.clip(0, len(data) - 1)] + np.uint8(1), PAD).astype(np.uint8)
                order = np.lexsort((ids[doc[a:b]], rows.view(f"S{WIDTH}").reshape(-1)))
                rows, owner = rows[order], ids[doc[a:b]][order]
                new = np.append(True, (rows[1:] != rows[:-1]).any(1))
                number = np.cumsum(new) - 1
                lengths, rest = encode_run(rows[new])
                out.append({"bucket": int(bucket[a]), "block": row["block"], "shared": lengths, "rest": rest,
                            "ids": owner[new].tobytes(), "places": place[a:b][order].astype(np.uint32).tobytes(),
                            "numbers": number.astype(np.uint32).tobytes(),
                            "later": (owner > owner[new][number]).tobytes()})
            if out:
                yield pa.RecordBatch.from_pylist(out, run_schema)

    names = ["shared", "rest", "ids", "places", "numbers", "later"]
    run_schema = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), *[(name, pa.binary()) for name in names]])

    def merged(group: pd.DataFrame) -> pd.DataFrame:
        runs = [decode_run(a, b) for a, b in zip(group["shared"], group["rest"])]
        order, lengths = merge_runs(runs, list(group["shared"]))
        rows, ids = np.concatenate(runs), np.concatenate([np.frombuffer(x, np.int64) for x in group["ids"]])
        least, most = np.empty(len(rows), int), np.empty(len(rows), int)
        least[order], most[order] = earlier_copies(rows[order], lengths, ids[order])
        n_left = (rows[:, WINDOW:] != PAD).sum(1)
        n_right = (rows[:, :WINDOW] != PAD).sum(1)
        out, base = [], 0
        for run, places, numbers, later in zip(runs, *(group[name] for name in names[3:])):
            at = np.frombuffer(numbers, np.uint32) + base
            later = np.frombuffer(later, bool)
            place = np.frombuffer(places, np.uint32).astype(np.int64)
            # A later document of the same block has an earlier copy of all there is.
            low, high = np.where(later, WINDOW - n_right[at], least[at]).clip(0), np.where(later, n_left[at], most[at])
            some = (high >= 0) & (high >= low)
            out.append(np.column_stack([place - high, place - low + WINDOW])[some].astype(np.uint32).tobytes())
            base += len(run)
        return pd.DataFrame({"block": group["block"], "spans": out})

    asked = blocks.select("block", "doc_ids", "texts").join(
        shared.groupBy("block").agg(F.collect_list("keys").alias("keys")), "block")
    spans = (asked.select("doc_ids", "texts", "block", "keys")
             .mapInArrow(sorted_runs, "bucket long, block long, " + ", ".join(f"{name} binary" for name in names))
             .groupBy("bucket").applyInPandas(merged, "block long, spans binary").where(F.length("spans") > 0))
    spans = staged(spans, "passage-spans").groupBy("block").agg(F.collect_list("spans").alias("spans"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            data, offsets, _ = block_texts(row)
            cover = np.frombuffer(b"".join(row["spans"] or []), np.uint32).reshape(-1, 2)
            change = np.bincount(cover[:, 0], minlength=len(data) + 1) - np.bincount(cover[:, 1], minlength=len(data) + 1)
            gone = np.cumsum(change)[:-1] > 0
            gone = whole_characters_gone(data, gone) if whole_characters else gone
            out = []
            for doc_id, text_hash, a, b in zip(row["doc_ids"], row["hashes"], offsets, offsets[1:]):
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone[a:b], [False]])))
                out.append({"doc_id": doc_id, "text_hash": text_hash, "n_bytes": b - a, "kept": data[a:b][~gone[a:b]].tobytes(),
                            "spans": [{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()]})
            yield pa.RecordBatch.from_pylist(out, kept_schema)

    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    kept_schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("n_bytes", pa.int64()), ("kept", pa.binary()), ("spans", span)])
    return blocks.select("block", "doc_ids", "hashes", "texts").join(spans, "block", "left").mapInArrow(
        apply, "doc_id long, text_hash long, n_bytes long, kept binary, spans array<struct<start: long, end: long>>")


def documents_without_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages from all documents: sizes, removed runs and a checksum of what is left."""
    left = remove_passages(read_documents(spark, folder))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
