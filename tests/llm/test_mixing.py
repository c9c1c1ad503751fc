"""The mix of sources: targets, limits and the blocks' parts."""

import re

from bobina.llm.mixing import BLOCK_WORDS, mix_sources, taken_words, targets


def table(spark, scale=40):
    rows = [(k, "w " * (k % 7 * scale) + "end x\n", f"s{k % 5 if k % 3 else 0}", k) for k in range(300)]
    rows += [(None, "a b", None, 0), (400, None, None, 0), (401, "", "z", 0), (402, "long " * 50000, "y", 0), (7, "a b", "s1", 0), (7, "a b", "s1", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, taken int")


def test_takes_reach_targets(spark):
    docs = table(spark)
    found = taken_words(docs).toPandas()
    assert len(found) == docs.count() and (found.taken <= 3 * found["size"]).all()
    sizes = {}
    for r in docs.collect():
        sizes[r.source] = sizes.get(r.source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    assert found["size"].sum() == sum(sizes.values())
    names = sorted((s for s in sizes if s is not None)) + [None]
    goal = dict(zip(names, targets([sizes[s] for s in names], [1 + k % 3 for k in range(len(names))], 3)))
    assert abs(sum(goal.values()) - sum(sizes.values())) < 1e-3
    by_target = found.groupby("target").taken.sum()
    assert all(abs(taken - sum(g for g in goal.values() if abs(g - target) < 1e-6)) <= 2 for target, taken in by_target.items())
    again = taken_words(docs).toPandas()
    key = ["doc_id", "size", "taken"]
    assert found[key].sort_values(key).fillna(-1).values.tolist() == again[key].sort_values(key).fillna(-1).values.tolist()


def test_every_stretch_has_the_mix(spark):
    rows, parts = mix_sources(table(spark))
    source = {r.row: (r.source, r.target) for r in rows.collect()}
    slots = {}
    for p in parts.collect():
        name, words = source[p.row], slots.setdefault(p.slot, {})
        words[name] = words.get(name, 0) + p.n_words
    assert all(len(words) == 1 for words in slots.values())  # a slot takes one source's block
    total = sum(target for _, target in set(source.values()))
    half = {}
    for slot in sorted(slots)[:len(slots) // 2]:
        for name, n in slots[slot].items():
            half[name] = half.get(name, 0) + n
    assert all(abs(half.get((s, t), 0) - t / 2) < 6 * BLOCK_WORDS for s, t in set(source.values())) and total > 0


def test_targets_stop_at_the_limit():
    # 20, 40 and 60 at first; the second stops at 30 and its excess goes 1 : 3 to the others.
    assert targets([10, 10, 100], [1, 2, 3], 3) == [22.5, 30.0, 67.5]
    assert targets([0, 0], [1, 2], 3) == [0.0, 0.0] and targets([], [], 3) == []


def test_empty_table(spark):
    assert taken_words(table(spark).limit(0)).count() == 0
