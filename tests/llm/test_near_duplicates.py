"""Near-duplicate groups against edit distances of texts made up for the test."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bobina.llm import near_duplicates as near_duplicates_module
from bobina.llm.near_duplicates import (
    by_rare_words, by_sample, components, document_groups, may_be_similar, near_duplicates, within, word_signatures,
)
from bobina.llm.words import words_of


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_decides_by_edit_distance():
    rnd = random.Random(4)
    pairs = []
    for _ in range(150):
        a = [rnd.randint(0, 50) for _ in range(rnd.randint(0, 90))]
        b = [x for x in a if rnd.random() > 0.06]
        for _ in range(rnd.randint(0, 12)):
            b.insert(rnd.randint(0, len(b)), rnd.randint(0, 50))
        pairs.append((a, b))
    limit = np.array([rnd.randint(0, 60) for _ in pairs])
    found = within(*[[np.array(p[k], np.uint32) for p in pairs] for k in (0, 1)], limit)
    for (a, b), most, n in zip(pairs, limit, found):
        assert n == (edit_distance(a, b) <= most)


def test_components(spark):
    nodes = spark.range(60).select(F.col("id").alias("node"))
    links = nodes.where("node % 20 < 19").select(F.col("node").alias("a"), (F.col("node") + 1).alias("b"))
    assert all(r.label == r.node // 20 * 20 for r in components(nodes, links).collect())


def test_groups(spark):
    rnd = random.Random(8)
    text = lambda n: [f"w{rnd.randint(0, 3000)}" for _ in range(n)]
    rows, group, line = [], {}, "a line that very many of these texts have in common with others"
    for g in range(60):
        base = text(rnd.choice([30, 80, 400]))
        for copy in range(1 if g % 3 else 2 if g else 60):  # one group of many near copies
            words = list(base)
            for _ in range(len(words) // 40):
                words[rnd.randrange(len(words))] = f"new{rnd.random()}"
            group[len(rows)] = g
            rows.append((len(rows), f"{line} " * (g % 2) + " ".join(words)))
    odd = [(900, None), (901, ""), (902, " "), (903, "one two"), (904, "one two"), (905, "two one"), (None, "no id here"), (906, "no id here"),
           (907, "again and " * 60000), (908, "again and " * 60000 + "end")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows + odd], "doc_id long, text string, class_id string").repartition(4)
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows) + len(odd)
    by_id = {r.doc_id: r.class_id for r in found}
    first = {}
    for k, g in group.items():
        assert by_id[k] == first.setdefault(g, k), (k, g)
    assert [by_id[k] for k in (900, 901, 902, 903, 904, 905, None, 906, 907, 908)] == [900, 900, 902, 903, 903, 905, 906, 906, 907, 907]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_finds_pairs_at_the_limit(spark):
    """A fifth of the words is replaced at random places, so few runs of words are left."""
    draw = np.random.default_rng(3)
    rows, lengths = [], [5, 10, 20, 40, 50, 60, 100, 300, 1000]
    for pair in range(100 * len(lengths)):
        n = lengths[pair % len(lengths)]
        text = [f"w{x}" for x in draw.integers(0, 100_000, n)]
        other = list(text)
        for at in draw.choice(n, n // 5, replace=False):
            other[at] = f"new{at}"
        rows += [(2 * pair, " ".join(text)), (2 * pair + 1, " ".join(other))]
    found = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(c in (d, d - d % 2) for d, c in found.items())
    met = np.array([found[d + 1] == d for d in range(0, len(rows), 2)]).reshape(-1, len(lengths)).mean(0)
    assert met.min() >= 0.95 and met.mean() >= 0.98


def test_documents(spark, data_root):
    """Every pair with a run of five words in common and a small edit distance is in one group, and
    groups hold nothing but such pairs and what they connect."""
    folder = os.path.join(data_root, "sf0.01")
    texts = {r.doc_id: (r.text or "").split() for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = {r.doc_id: r.class_id for r in document_groups(spark, folder).collect()}
    assert sorted(found) == sorted(texts)
    runs = {d: {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for d, w in texts.items()}
    by_run = {}
    for d, own in runs.items():
        for run in own:
            by_run.setdefault(run, []).append(d)
    near = {(a, b) for ds in by_run.values() if len(ds) < 60 for a in ds for b in ds if a < b}
    near = sorted((a, b) for a, b in near if min(len(texts[a]), len(texts[b])) >= 0.8 * max(len(texts[a]), len(texts[b])))
    number = {}
    words = {d: np.array([number.setdefault(w, len(number)) for w in text], np.uint32) for d, text in texts.items()}
    limit = np.array([max(len(texts[a]), len(texts[b])) // 5 for a, b in near])
    similar = within([words[a] for a, _ in near], [words[b] for _, b in near], limit)
    close = {pair for pair, n in zip(near, similar) if n}
    assert len(close) > 50
    assert not [(a, b) for a, b in close if found[a] != found[b]]
    for d, c in found.items():
        assert d == c or any((min(d, o), max(d, o)) in close for o, k in found.items() if k == c and o != d) or not texts[d]


def test_signatures_never_rule_out_similar_texts_and_rule_out_most_others(spark):
    """Lengths lie on both sides of where the words of longer texts begin to be sampled."""
    draw = np.random.default_rng(5)
    rows = []
    for pair, n in enumerate([1, 6, 40, 700, 1000, 1023, 1024, 1100, 2050, 5000] * 4):
        text = [f"w{x}" for x in draw.integers(0, 2000, n)]
        for apart, share in enumerate((0.2, 0.4)):
            other = list(text)
            for at in draw.choice(n, int(n * share), replace=False):
                other[at] = f"new{at}"
            other = other[:n - int(n * share) // 8] if apart == 0 and n > 1000 else other
            words = words_of(pa.array([" ".join(text), " ".join(other)]))
            signature, halved = (x.to_pylist() for x in word_signatures(words, 0.75))
            rows += [(2 * pair + apart, apart, n, side, size, signature[side], halved[side])
                     for side, size in enumerate((len(text), len(other)))]
    table = spark.createDataFrame(rows, "pair int, apart int, n int, side int, n_words long, signature array<long>, halved long")
    a, b = (by_sample(table.where(F.col("side") == k)).select(
        "pair", "halved", "apart", "n", *[F.col(c).alias(f"{c}_{name}") for c in ("n_words", "signature", "second")])
        for k, name in enumerate("ab"))
    met = a.join(b.drop("apart", "n"), ["pair", "halved"]).where(~(F.col("second_a") & F.col("second_b")) & may_be_similar(0.75))
    found = [(r.apart, r.n) for r in met.collect()]
    assert sum(apart == 0 for apart, _ in found) == 40  # each pair once
    assert not [n for apart, n in found if apart == 1 and n >= 700]


@pytest.mark.parametrize("crowd", [4, 32])
def test_finds_pairs_that_share_half_their_text_with_many_others(spark, monkeypatch, crowd):
    """Half of every text is one passage. Pairs differ in a fifth of their words, all outside of it."""
    monkeypatch.setattr(near_duplicates_module, "CROWD", crowd)
    draw = np.random.default_rng(9)
    rows, lengths = [], [40, 100, 300, 1000]
    for n in lengths:
        passage = [f"p{n}-{k}" for k in range(n // 2)]
        for pair in range(60):
            own = [f"w{x}" for x in draw.integers(0, 100_000, n - n // 2)]
            other = list(own)
            for at in draw.choice(len(own), n // 5, replace=False):
                other[at] = f"new{pair}-{at}"
            rows += [(len(rows) + side, " ".join([*words[:5], *passage, *words[5:]])) for side, words in enumerate((own, other))]
    found = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(8)).collect()}
    assert all(c in (d, d - d % 2) for d, c in found.items())
    met = np.array([found[d + 1] == d for d in range(0, len(rows), 2)]).reshape(len(lengths), -1).mean(1)
    assert met.min() >= 0.9 and met.mean() >= 0.95


@pytest.mark.parametrize("part_words", [10_000, 1 << 18])
def test_finds_pairs_that_share_most_of_their_text_with_many_others(spark, monkeypatch, part_words):
    """Seven tenths of every text are one passage. Pairs differ in a fifth of their words, all outside of
    it, so hardly a run of words tells a pair from the others."""
    monkeypatch.setattr(near_duplicates_module, "PART_WORDS", part_words)
    draw = np.random.default_rng(10)
    rows = []
    for n in (100, 1000):
        passage = [f"p{n}-{k}" for k in range(n * 7 // 10)]
        for pair in range(60):
            own = [f"w{x}" for x in draw.integers(0, 100_000, n - len(passage))]
            other = list(own)
            for at in range(len(own)):
                if at % 3:
                    other[at] = f"new{pair}-{at}"
            rows += [(len(rows) + side, " ".join([*words[:5], *passage, *words[5:]])) for side, words in enumerate((own, other))]
    found = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(8)).collect()}
    assert found == {d: d - d % 2 for d in range(len(rows))}


def test_texts_with_a_common_passage_meet_by_their_own_words_only(spark):
    """Unrelated texts share no bucket, so the work grows with the texts and not with their pairs."""
    rows, passage = [], [f"p{k}" for k in range(60)]
    for pair in range(100):
        own = [f"w{pair}-{k}" for k in range(40)]
        other = [f"new{pair}-{k}" if k % 2 else word for k, word in enumerate(own)]
        rows += [(pair, " ".join([*words[:5], *passage, *words[5:]])) for words in (own, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    node = F.xxhash64("text").alias("node")
    met = by_rare_words(docs.select(node, F.col("text").alias("label")), docs, 0.8).join(docs.select("doc_id", node), "node")
    buckets = met.groupBy("key").agg(F.collect_set("doc_id").alias("pairs"), F.count("*").alias("n")).collect()
    assert {tuple(b.pairs) for b in buckets} == {(pair,) for pair in range(100)} and {b.n for b in buckets} == {2}
