"""Passage removal against a brute-force search over texts made up for the test."""

import hashlib
import os
import random
import time
from collections import Counter

import numpy as np
import pytest

from bobina.llm import passages


def brute_force(rows, width=50):
    """Removed runs and remaining bytes of every row, by the first document of each string."""
    first, out = {}, []
    texts = [(-(1 << 63) if d is None else d, (t or "").encode()) for d, t in rows]
    for doc_id, text in texts:
        for at in range(len(text) - width + 1):
            key = text[at:at + width]
            first[key] = min(first.get(key, doc_id), doc_id)
    for doc_id, text in texts:
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - width + 1):
            if first[text[at:at + width]] < doc_id:
                gone[at:at + width] = True
        runs = int((np.diff(np.concatenate([[0], gone])) == 1).sum())
        out.append((doc_id, len(text), int(gone.sum()), runs, hashlib.sha256(np.frombuffer(text, np.uint8)[~gone].tobytes()).hexdigest()))
    return sorted(out)


def result(df):
    return sorted((-(1 << 63) if r.doc_id is None else r.doc_id, r.n_bytes, r.n_bytes - len(r.kept), len(r.spans),
                   hashlib.sha256(r.kept).hexdigest()) for r in df.collect())


@pytest.fixture(params=[1 << 24, 3000])
def block_bytes(request, monkeypatch):
    monkeypatch.setattr(passages, "BLOCK_BYTES", request.param)


def test_equals_brute_force(spark, block_bytes):
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abé ") for _ in range(rnd.randint(1, 9)))
    shared = [" ".join(word() for _ in range(n)) for n in (9, 10, 11, 12, 15, 30, 60)]
    rows = []
    for k in rnd.sample(range(200), 80):
        text = "".join(rnd.choice(shared)[rnd.randint(0, 5):] + word() * rnd.randint(0, 6) for _ in range(rnd.randint(1, 5)))
        rows.append((k, text))
    rows += [(300, rows[0][1]), (301, rows[0][1]), (301, rows[0][1]), (None, shared[5]), (None, shared[5]), (302, None), (303, ""),
             (304, "x" * 500), (305, "x" * 49), (306, "x" * 50), (-7, "y" * 60), (307, "y" * 50 + "\0" * 70), (308, "\0" * 60)]
    rnd.shuffle(rows)
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, block string").repartition(3)
    assert result(passages.remove_passages(docs)) == brute_force(rows)


def test_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, passages.documents_without_passages(spark, folder).collect())) == brute_force(rows)


def test_merge_yields_order_and_common_prefixes():
    rnd = np.random.default_rng(2)
    runs = []
    for n in (1, 7, 40, 3, 25):
        rows = rnd.integers(0, 2, (n, passages.WIDTH)).astype(np.uint8)
        rows[:, :70] = rows[:, :1]
        runs.append(np.unique(rows, axis=0))
    coded = [passages.encode_run(run) for run in runs]
    assert all((passages.decode_run(*code) == run).all() for code, run in zip(coded, runs))
    order, lengths = passages.merge_runs(runs, [code[0] for code in coded])
    merged = [row.tobytes() for row in np.concatenate(runs)[order]]
    assert merged == sorted(merged) and len(merged) == sum(map(len, runs))
    assert lengths[1:].tolist() == [len(os.path.commonprefix([a, b])) for a, b in zip(merged, merged[1:])]


def test_repeated_values_of_many_runs_take_time_in_proportion():
    """Searching all repeated values anew for each of these runs takes far longer."""
    rnd = np.random.default_rng(3)
    runs = [rnd.integers(0, 4_000_000, 1000).astype(np.uint32) for _ in range(4000)]
    start = time.process_time()
    found = passages.repeated_values(runs)
    assert time.process_time() - start < 20
    n = Counter(np.concatenate(runs).tolist())
    assert all(x.tolist() == sorted({v for v in run.tolist() if n[v] > 1}) for x, run in zip(found, runs))


def test_empty_table(spark):
    assert passages.remove_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
