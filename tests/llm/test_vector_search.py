"""Top partners against brute force over vectors made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from bobina.llm import vector_search


@pytest.fixture()
def small_parts(monkeypatch):
    for name, value in (("SHARD_ROWS", 80), ("LEAF_ROWS", 8), ("BLOCK_QUERIES", 30)):
        monkeypatch.setattr(vector_search, name, value)


@pytest.mark.parametrize("spread", [0.02, 1.0, 1e6])
def test_equals_brute_force(spark, small_parts, spread):
    random = np.random.default_rng(3)
    vectors = random.normal(0, spread, (400, 6))
    vectors[50:90] = vectors[50]  # many ties
    ids = random.permutation(1000)[:400] - 300
    odd = [(5000, None), (5020, []), (5040, [1.0, None]), (5060, [1.0, float("nan")]), (None, [0.0] * 6), (5080, [2.0, 3.0]),
           (5001, [1.0, 1.0])]
    table = spark.createDataFrame([(int(i), v.tolist(), 1) for i, v in zip(ids, vectors)] + [(*o, 1) for o in odd],
                                  "vec_id long, embedding array<double>, rank int").repartition(5)
    found = {}
    for r in vector_search.top_vectors(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert found.pop(5080) == [(1, 5001, 64 * (128 + 192))]
    whole = np.floor(vectors * 64).astype(np.int64)
    asked = [k for k in range(400) if ids[k] % 20 == 0]
    assert set(found) == {ids[k] for k in asked}
    for k in asked:
        scores = whole @ whole[k]
        order = [j for j in np.lexsort((ids, -scores)) if j != k][:20]
        assert found[ids[k]] == [(n + 1, ids[j], scores[j]) for n, j in enumerate(order)]


def test_scores_beyond_exact_doubles(spark):
    # Components made up so that sums need more than a double's 53 bits.
    rows = [(20, [2.0 ** 24 + 1.0, 1.0]), (21, [2.0 ** 24 + 1.0, 1.0]), (22, [2.0 ** 24 + 1.0, 2.0]), (23, [-(2.0 ** 24), 0.0])]
    found = vector_search.top_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 20)
    big = (64 * (2 ** 24 + 1)) ** 2
    assert [(r.vec_id, r.score) for r in found.orderBy("rank").collect()] == [
        (22, big + 2 * 64 ** 2), (21, big + 64 ** 2), (23, -64 * (2 ** 24 + 1) * 64 * 2 ** 24)]


def test_empty_table(spark):
    assert vector_search.top_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
