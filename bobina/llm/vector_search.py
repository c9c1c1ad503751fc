"""Exact search for the vectors with the largest inner products, with one KD-tree per shard.

Every shard's tree splits at medians and keeps tight boxes around its leaves. Queries come in
blocks. The best score that a query can reach in a box bounds the box; leaves are visited from the
best bound down until no bound reaches the query's k-th score. That score starts with what the
query finds among its own block. Each block searches one shard first and takes the k-th scores found
there to all others. Vectors are dealt to shards by hash, so every shard is as good a first one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bobina.llm.corpus import staged
from bobina.sources.tables import table_path

SHARD_ROWS = 16_384
LEAF_ROWS = 256
BLOCK_QUERIES = 512
EXACT_DOUBLES = 2.0 ** 53


def leaves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row order by leaf and where leaves begin: halves at the median of the widest dimension."""
    order, begins, todo = [], [], [np.arange(len(vectors))]
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF_ROWS:
            begins.append(sum(map(len, order)))
            order.append(rows)
            continue
        here = vectors[rows]
        widest = np.argmax(here.max(0) - here.min(0))
        rows = rows[np.argpartition(here[:, widest], len(rows) // 2)]
        todo += [rows[len(rows) // 2:], rows[:len(rows) // 2]]
    return np.concatenate(order), np.array(begins)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` and ``b``, which hold whole numbers."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < EXACT_DOUBLES:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


def search(queries: np.ndarray, own: np.ndarray, least: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
           begins: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(query row, vector id, score) of each query's ``k`` best vectors of a shard, smaller ids first
    among equal scores, without the query's ``own`` id and without scores below ``least``; then the
    new ``least``, raised to the k-th score wherever ``k`` vectors were found."""
    low, high = np.minimum.reduceat(vectors, begins), np.maximum.reduceat(vectors, begins)
    bound = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    bound += np.abs(queries) @ np.maximum(np.abs(low), np.abs(high)).T * 1e-12  # what doubles may round off
    ends = np.append(begins[1:], len(ids))
    least = least.copy()
    row, found, score = (np.zeros(0, np.int64) for _ in range(3))
    visit = np.argsort(-bound, 1, kind="stable")
    for turn in range(len(begins)):
        leaf = visit[:, turn]
        going = np.flatnonzero(bound[np.arange(len(leaf)), leaf] >= least)
        if not len(going):
            break
        parts = [(row, found, score)]
        for at in np.unique(leaf[going]):
            rows, part = going[leaf[going] == at], slice(begins[at], ends[at])
            scores = products(queries[rows], vectors[part])
            q, v = np.nonzero((scores >= least[rows, None]) & (own[rows, None] != ids[part]))
            parts.append((rows[q], ids[part][v], scores[q, v]))
        row, found, score = map(np.concatenate, zip(*parts))
        order = np.lexsort((found, ~score, row))
        place = np.arange(len(order)) - np.searchsorted(row[order], row[order])
        row, found, score = (x[order[place < k]] for x in (row, found, score))
        last = place[place < k] == k - 1
        least[row[last]] = np.maximum(least[row[last]], score[last])
    return row, found, score, least


def top_vectors(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """Each query's ``k`` vectors with the largest inner product of components ``floor(scale * x)``.

    ``vectors`` has vec_id and embedding. Returns query_id, rank, vec_id and score, ties to the
    smaller vec_id. Vectors that are NULL or empty, lack a vec_id or hold NULL or non-finite components take no
    part; vectors are compared with those of the same length. Of queries with the same vec_id one
    counts, and a query never finds rows with its own vec_id. Scores must fit 64-bit integers.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select(
        F.col("vec_id").cast("long").alias("id"), whole.alias("v"), F.size("embedding").alias("size"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = staged(rows, "vectors")
    asking = rows.where("asks").dropDuplicates(["id"])
    shards, blocks = (max(1, math.ceil(x.count() / n)) for x, n in ((rows, SHARD_ROWS // 2), (asking, BLOCK_QUERIES)))

    def tree(group: pd.DataFrame) -> pd.DataFrame:
        matrix = np.stack(group["v"].to_numpy())
        order, begins = leaves(matrix)
        return pd.DataFrame([{"size": matrix.shape[1], "shard": group["shard"].iat[0],
                              "ids": group["id"].to_numpy(np.int64)[order].tobytes(),
                              "vectors": matrix[order].astype("<f8").tobytes(), "begins": begins.astype(np.int64).tobytes()}])

    def block(group: pd.DataFrame) -> pd.DataFrame:
        matrix, least = np.stack(group["v"].to_numpy()), np.full(len(group), -np.inf)
        if len(matrix) > k:
            scores = products(matrix, matrix).astype(float)
            np.fill_diagonal(scores, -np.inf)
            least = -np.partition(-scores, k - 1, 1)[:, k - 1]
        return pd.DataFrame([{"size": matrix.shape[1], "block": group["block"].iat[0], "own": group["id"].to_numpy(np.int64).tobytes(),
                              "queries": matrix.astype("<f8").tobytes(), "least": least.tobytes()}])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                get = lambda name, kind=np.float64: np.frombuffer(row[name], kind)
                own, least, hits = get("own", np.int64), get("least"), [[], [], []]
                if row["ids"] is not None:
                    at, ids, scores, least = search(get("queries").reshape(len(own), -1), own, least, get("ids", np.int64),
                                                    get("vectors").reshape(-1, row["size"]), get("begins", np.int64), k)
                    hits = [own[at], ids, scores]
                yield pa.record_batch([pa.array([row["size"]], pa.int32()), pa.array([row["block"]]), pa.array([least.tobytes()]),
                                       *[pa.array([x], pa.list_(pa.int64())) for x in hits]],
                                      ["size", "block", "least", "query_id", "vec_id", "score"])

    def searched(asked: DataFrame) -> DataFrame:
        return asked.join(trees, ["size", "shard"], "left").mapInArrow(
            run, "size int, block long, least binary, query_id array<long>, vec_id array<long>, score array<long>")

    trees = staged(rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards))).groupBy("size", "shard").applyInPandas(
        tree, "size int, shard long, ids binary, vectors binary, begins binary"), "trees")
    asked = staged(asking.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).groupBy("size", "block").applyInPandas(
        block, "size int, block long, own binary, queries binary, least binary"), "query-blocks")
    home = F.pmod("block", F.lit(shards))
    first = staged(searched(asked.withColumn("shard", home)), "first-shards")
    others = asked.drop("least").join(first.select("size", "block", "least"), ["size", "block"]).withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))).where(F.col("shard") != home)
    found = first.unionByName(searched(others)).select(F.explode(F.arrays_zip("query_id", "vec_id", "score")).alias("hit")).select("hit.*")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(best).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best partners of every 20th embedding among all others."""
    return top_vectors(spark.read.parquet(table_path(folder, "embeddings")), F.col("vec_id") % 20 == 0)
