"""Compress vectors to short codes: every part of a vector becomes the index of its nearest entry in
a codebook learned for that part.

Nearest entries are found through memoised grid cells. The cell of a part is known by its coarse
coordinates; for each cell only the entries are kept that can be nearest somewhere in its box, those
whose least distance to the box is not above another's greatest distance (both bounded through the
distance to the box's middle). Parts are compared with these entries alone, in whole numbers, so
results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bobina.llm.corpus import staged
from bobina.operators.joins import is_small
from bobina.sources.tables import table_path

CELL = 32  # width of a grid cell
MAX_CELLS = 200_000
BLOCK_ROWS = 256
LARGEST = 1 << 40  # larger components count as this
FAR = 1 << 60  # greater squared distances count as this, so that sums stay whole numbers


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    apart = a - b
    exact = np.square(apart).sum(1)
    if np.abs(apart).max(initial=0) >= 1 << 27:
        exact[np.square(apart.astype(np.float64)).sum(1) >= FAR] = FAR
    return exact


class CellCache:
    """The nearest entry of one codebook for any part, with the cells seen so far."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.lengths = np.square(entries.astype(np.float64)).sum(1)
        self.reach = (CELL - 1) / 2 * entries.shape[1] ** 0.5  # from a cell's middle to its corners
        self.known: dict[bytes, np.ndarray] = {}

    def undominated(self, cells: np.ndarray) -> list[np.ndarray]:
        """For each cell the entries that can be nearest to a point in its box, ascending."""
        middle = cells * float(CELL) + (CELL - 1) / 2
        size = np.square(middle).sum(1)[:, None] + self.lengths
        apart = np.maximum(size - 2 * middle @ self.entries.T.astype(np.float64), 0)
        # Doubles can be off by a rounding error; a little slack only keeps entries.
        least, greatest = np.sqrt(np.maximum(apart - size * 1e-12, 0)) - self.reach, np.sqrt(apart + size * 1e-12) + self.reach
        near = least <= greatest.min(1, keepdims=True)
        return [np.flatnonzero(row) for row in near]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each part's nearest entry, the lower of equally near ones, and the squared distance."""
        index, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        for at in range(0, len(parts), BLOCK_ROWS):
            block = parts[at:at + BLOCK_ROWS]
            cells = block // CELL
            keys = [cell.tobytes() for cell in cells]
            new = {key: k for k, key in enumerate(keys) if key not in self.known}
            if len(self.known) + len(new) > MAX_CELLS:
                self.known.clear()
                new = {key: k for k, key in enumerate(keys)}
            if new:
                self.known.update(zip(new, self.undominated(cells[list(new.values())])))
            near = [self.known[key] for key in keys]
            begin = np.concatenate([[0], np.cumsum([len(n) for n in near])])
            row, entry = np.repeat(np.arange(len(block)), np.diff(begin)), np.concatenate(near)
            apart = squared_distances(block[row], self.entries[entry])
            least = np.minimum.reduceat(apart, begin[:-1])
            hits = np.flatnonzero(apart == least[row])
            index[at:at + len(block)] = entry[hits[np.searchsorted(row[hits], np.arange(len(block)))]]
            distance[at:at + len(block)] = least
        return index, distance


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of whole numbers as rows of ``width``; shorter ones are filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and the components as ``floor(scale * x)``, of vectors whose components are all finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("embedding").isNotNull() & finite)
    whole = lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST))))
    return rows.select("vec_id", "label", F.transform("embedding", lambda x: whole(x).cast("long")).alias("v"))


def move_entries(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Replace each entry by the floor of the mean of the parts nearest to it; unused entries stay."""
    n_parts, n_entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        caches = [CellCache(book) for book in books]
        total, count = np.zeros_like(books), np.zeros((n_parts, n_entries), np.int64)
        for batch in batches:
            for p, parts in enumerate(np.split(matrix(batch.column(0), n_parts * width), n_parts, 1)):
                index, _ = caches[p].nearest(parts)
                np.add.at(total[p], index, parts)
                count[p] += np.bincount(index, minlength=n_entries)
        part, entry = np.nonzero(count)
        yield pa.record_batch([pa.array(part), pa.array(entry), pa.array(count[part, entry]),
                               pa.array(total[part, entry].tolist(), pa.list_(pa.int64()))], ["part", "entry", "n", "total"])

    found = rows.select("v").mapInArrow(sums, "part long, entry long, n long, total array<long>").groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[k]) for k in range(width)]).alias("total"))
    moved = books.copy()
    for row in found.collect():  # at most one row for each entry
        moved[row.part, row.entry] = np.array(row.total) // row.n
    return moved


def learn_codebooks(rows: DataFrame, parts: int, entries: int, rounds: int) -> np.ndarray:
    """One codebook for each part position, starting from the vectors with the smallest vec_ids."""
    longest = rows.agg(F.max(F.size("v"))).first()[0] or 1
    width = -(-longest // parts)
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "v").select("v").limit(entries).collect()  # fixed number
    start = np.zeros((len(first), parts * width), np.int64)
    for k, row in enumerate(first):
        start[k, :len(row.v)] = row.v
    books = np.stack(np.split(start, parts, 1))
    for _ in range(rounds if first else 0):
        books = move_entries(rows, books)
    return books


def encode_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
                   ) -> tuple[DataFrame, np.ndarray]:
    """Compress every vector to one byte for each of its ``parts``, with codebooks learned from all.

    Returns vec_id, label, code (binary) and error (squared distance to the entries, in units of
    ``1 / scale``), and the codebooks as an array of part, entry and component. Vectors that are NULL
    or hold NULL or non-finite components take no part. Vectors shorter than the longest, or than the
    next multiple of ``parts``, count as filled up with zeros. Repeated rows are compressed one by one.
    """
    rows = staged(whole_vectors(vectors, scale), "whole-vectors")
    books = learn_codebooks(rows, parts, entries, rounds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        caches = [CellCache(book) for book in books]
        for batch in batches:
            pieces = np.split(matrix(batch.column("v"), books.shape[0] * books.shape[2]), parts, 1)
            index, error = map(np.array, zip(*(cache.nearest(piece) for cache, piece in zip(caches, pieces))))
            codes = [code.tobytes() for code in index.T.astype(np.uint8)]
            yield pa.record_batch([batch.column("vec_id"), batch.column("label"), pa.array(codes, pa.binary()),
                                   pa.array(error.sum(0))], ["vec_id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    schema = f"vec_id {kinds['vec_id']}, label {kinds['label']}, code binary, error long"
    return rows.mapInArrow(run, schema), books


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Compress the embeddings: codes and errors, the error of each label and a checksum of the codebooks."""
    codes, books = encode_vectors(spark.read.parquet(table_path(folder, "embeddings")))
    codes = staged(codes, "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.try_sum("error").alias("label_error"))
    by_label = F.broadcast(by_label) if is_small(by_label) else by_label
    text = ",".join(map(str, books.reshape(-1).tolist()))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.sha2(F.lit(text), 256).alias("codebooks_sha256"))
