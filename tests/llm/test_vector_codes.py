"""Vector codes against brute force over vectors made up for the test."""

import hashlib

import numpy as np
import pytest

from bobina.llm import vector_codes
from bobina.llm.vector_codes import CellCache, compressed_embeddings, encode_vectors


def brute_force(vectors, parts, entries, rounds):
    books = [v[:entries].copy() for v in np.split(vectors, parts, 1)]
    for turn in range(rounds + 1):
        index, error = [], 0
        for p, part in enumerate(np.split(vectors, parts, 1)):
            apart = ((part[:, None] - books[p][None]) ** 2).sum(2)
            index.append(apart.argmin(1))
            error = error + apart.min(1)
            if turn < rounds:
                for k in range(len(books[p])):
                    if (index[p] == k).any():
                        books[p][k] = part[index[p] == k].sum(0) // (index[p] == k).sum()
    return np.stack(index, 1), error, np.stack(books)


@pytest.mark.parametrize("spread, count", [(0.1, 700), (0.004, 700), (3000.0, 300), (0.1, 9)])
def test_equals_brute_force(spark, monkeypatch, spread, count):
    monkeypatch.setattr(vector_codes, "MAX_CELLS", 300)
    random = np.random.default_rng(8)
    vectors = random.normal(0, spread, (count, 12)).astype(np.float32)
    vectors[5:8] = vectors[5]
    ids = random.permutation(2000)[:count] - 500
    rows = [(int(i), v.tolist(), k % 3 or None) for k, (i, v) in enumerate(zip(ids, vectors))]
    odd = [(-900, None, 1), (-901, [1.0, None], 1), (-902, [float("nan")] * 12, 1), (-903, [float("-inf")] * 12, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").repartition(4)
    codes, books = encode_vectors(table, entries=40)
    order = np.argsort(ids)
    code, error, expected = brute_force(np.floor(vectors[order].astype(float) * 1024).astype(np.int64), 4, 40, 4)
    assert books.tolist() == expected.tolist()
    found = {r.vec_id: (list(r.code), r.error) for r in codes.collect()}
    assert found == {int(i): (c.tolist(), int(e)) for i, c, e in zip(ids[order], code, error)}


def test_keeps_only_entries_that_can_be_nearest():
    entries = np.array([[0, 0], [40, 40], [500, 500], [0, 0]])
    cache = CellCache(entries)
    index, distance = cache.nearest(np.array([[1, 1], [30, 30], [499, 480], [20, 20]]))
    assert (index.tolist(), distance.tolist()) == ([0, 1, 2, 0], [2, 200, 401, 800])
    assert [n.tolist() for n in cache.known.values()] == [[0, 1, 3], [2]]


def test_short_vectors_and_query(spark, scratch):
    rows = [(3, [1.0], 1), (1, [], 1), (2, [0.5, 0.0, 0.0, 0.0, 0.25], None), (2, [0.5, 0.0, 0.0, 0.0, 0.25], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    table.write.parquet(f"{scratch}/embeddings.parquet")
    found = sorted(compressed_embeddings(spark, scratch).collect(), key=lambda r: r.vec_id)
    assert [(r.vec_id, r.code, r.error, r.label_error) for r in found] == [
        (1, "00000000", 0, 0), (2, "01000100", 0, 0), (2, "01000100", 0, 0), (3, "03000000", 0, 0)]
    books = [[0, 0], [512, 0], [512, 0], [1024, 0]] + [[0, 0]] * 4 + [[0, 0], [256, 0], [256, 0], [0, 0]] + [[0, 0]] * 4
    text = ",".join(str(x) for entry in books for x in entry)
    assert {r.codebooks_sha256 for r in found} == {hashlib.sha256(text.encode()).hexdigest()}


def test_huge_components(spark):
    rows = [(k, [x] * 4, 1) for k, x in enumerate([0.0, 1e30, -1e30, 5e5, 1.0])]
    codes, _ = encode_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), entries=2, rounds=0)
    found = {r.vec_id: (list(r.code), r.error) for r in codes.collect()}
    assert found == {0: ([0] * 4, 0), 1: ([1] * 4, 0), 2: ([0] * 4, 4 << 60), 3: ([0] * 4, 4 * 512000000 ** 2), 4: ([0] * 4, 4 << 20)}


def test_empty_table(spark):
    codes, books = encode_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))
    assert codes.count() == 0 and books.shape[1] == 0
