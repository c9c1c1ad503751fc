"""Near-duplicate documents by Order MinHash, verified by banded alignment.

A text's three-word runs are labelled with their occurrence number. Each of 48 sketches keeps the
two runs with the smallest hashes, in text order; texts with an equal sketch are candidates. This
favours texts that few edits turn into each other. With a fifth of the words replaced at random
places, a third of the runs are common to both texts and 99 of 100 pairs share a sketch. Few edits
can change every run of a short text, so short texts have sketches of three single words too.
A candidate pair counts when the edit distance in words, computed within a band around the
diagonal, is at most a fifth of the longer text.

Equal texts are one node from the start. In each bucket of an equal sketch, every text is first
compared with the bucket's pivot only, so large groups cost a comparison for each text and sketch.
Texts that share a bucket but are in different groups afterwards are then compared with each other.
Where very many groups meet, as around a passage that unrelated texts have in common, the bucket tells
little. Its texts meet by their rarest words instead, of which each takes so many that no similar pair
is missed.
Pairs are not compared if their lengths or an odd sketch of their words rule them out. The sketches
estimate how many words only one text has; the limit lies 4 standard deviations beyond what similar
texts have.
"""

from __future__ import annotations

from collections.abc import Iterator
from types import ModuleType
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bobina.llm.corpus import read_documents, staged
from bobina.llm.words import Words, binaries, mix, shingles, slices, words_of
from bobina.operators.joins import join_small

# Words in a run, runs that a sketch keeps, and sketches: for all texts, and more for short ones.
RUNS, SHORT_RUNS = (3, 2, 48), (1, 3, 24)
SHORT_WORDS = 50
# In a crowded bucket a text meets more texts of other groups than this, on average.
CROWD = 32
# How many words are put in order at once, and the sample that tells which words are rare: texts, and
# words of each.
PART_WORDS = 1 << 18
SAMPLED_TEXTS, SAMPLED_WORDS = 1 << 12, 1 << 10
WORDS_BEFORE = 16
PLACE_BITS = 20
LAST = np.uint64((1 << 64) - 1)
CELLS = 1 << 15
SIGNATURE_BITS, SIGNED_WORDS = 2048, 1024
TRAITS = ["n_words", "signature", "halved"]
FIRST_ID = -(1 << 63)


def occurrences(values: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Hashes that tell the first, second, ... occurrence of a run in its text apart."""
    order = np.lexsort((values, doc))
    v, d = values[order], doc[order]
    new = np.append(True, (v[1:] != v[:-1]) | (d[1:] != d[:-1]))[:len(v)]
    begins = np.flatnonzero(new)
    number = np.arange(len(v)) - np.repeat(begins, np.diff(np.append(begins, len(v))))
    out = values.copy()
    again = number > 0
    out[order[again]] = mix(v[again] + number[again].astype(np.uint64))
    return out


def word_signatures(words: Words, similarity: float) -> tuple[pa.Array, pa.Array]:
    """Odd sketches of the texts' words, and how often each text's words were halved for that.

    Each word flips one of ``SIGNATURE_BITS`` bits, so the bits in which two sketches differ come
    from words that only one of the texts has. Longer texts use a sample of the words, the same
    ones in every text; those near the next halving have a second sketch with half the sample.
    """
    size = np.diff(words.first)
    halved = np.ceil(np.log2(size // SIGNED_WORDS + 1)).astype(np.int64)
    second = size >= similarity * (SIGNED_WORDS << halved)
    at = np.concatenate([[0], np.cumsum(1 + second)])
    hashes = occurrences(words.hashes, words.doc)
    bit, sample = hashes & np.uint64(SIGNATURE_BITS - 1), (hashes >> np.uint64(32)).astype(np.int64)
    out = np.zeros((at[-1], SIGNATURE_BITS // 64), np.uint64)
    for extra in (0, 1):
        chosen = sample & ((1 << (halved + extra)) - 1)[words.doc] == 0
        chosen &= second[words.doc] | (extra == 0)
        place = bit[chosen]
        np.bitwise_xor.at(out, ((at[:-1] + extra)[words.doc[chosen]], (place >> np.uint64(6)).astype(np.int64)),
                          np.uint64(1) << (place & np.uint64(63)))
    offsets = pa.array(at * out.shape[1], pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(out.reshape(-1).view(np.int64))), pa.array(halved)


def by_sample(rows: DataFrame) -> DataFrame:
    """One row for each signature of a text: ``halved`` says how its words were sampled."""
    size = SIGNATURE_BITS // 64
    version = lambda k: F.struct((F.col("halved") + k).alias("halved"), F.slice("signature", k * size + 1, size).alias("signature"), F.lit(bool(k)).alias("second"))
    both = F.array(version(0), version(1))
    return rows.withColumn("version", F.explode(F.when(F.size("signature") > size, both).otherwise(F.array(version(0))))).select(
        *[c for c in rows.columns if c not in ("halved", "signature")], "version.*")


def most_flips(shorter: Any, longer: Any, halved: Any, similarity: float, use: ModuleType) -> Any:
    """In how many bits the signatures of similar texts differ at most, for columns or numpy arrays;
    ``use`` is the module with their functions."""
    # Words in one text only, at most; then how many bits they flip, and the variance of that.
    kept = 0.5 ** halved
    own = (shorter - longer + 2 * use.floor((1 - similarity) * longer + 1e-9)) * kept
    fade = use.exp(own * (-2 / SIGNATURE_BITS))
    variance = SIGNATURE_BITS / 4 * (1 - fade * fade) - own * kept * fade * fade
    return SIGNATURE_BITS / 2 * (1 - fade) + 4 * use.sqrt((variance + use.abs(variance)) / 2) + 1e-6


def may_be_similar(similarity: float) -> Column:
    """Whether the lengths and signatures of a pair (``_a``, ``_b``) allow the similarity."""
    shorter, longer = F.least("n_words_a", "n_words_b"), F.greatest("n_words_a", "n_words_b")
    differ = sum(F.bit_count(F.col("signature_a")[k].bitwiseXOR(F.col("signature_b")[k])) for k in range(SIGNATURE_BITS // 64))
    return (shorter >= similarity * longer) & (differ <= most_flips(shorter, longer, F.col("halved"), similarity, F))


def likely(pairs: DataFrame, traits: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of nodes that lengths and signatures allow."""
    a, b = (by_sample(traits).select(F.col("node").alias(side), "halved", *[F.col(c).alias(f"{c}_{side}") for c in ("n_words", "signature", "second")])
            for side in "ab")
    met = pairs.join(a, "a").join(b, ["b", "halved"])
    return met.where(~(F.col("second_a") & F.col("second_b")) & may_be_similar(similarity)).select("a", "b")


def order_sketches(words: Words, run: int, kept: int, sketches: int) -> tuple[np.ndarray, np.ndarray]:
    """The sketches of every text that has words, and those texts' places."""
    values, first = shingles(words, run)
    size = np.diff(first)
    some = np.flatnonzero(size)
    if not len(some):
        return np.zeros((0, sketches), np.int64), some
    begins, size = first[some], size[some]
    doc = np.repeat(np.arange(len(some)), size)
    values = occurrences(values, doc)
    place = (np.arange(len(values)) - np.repeat(begins, size)).astype(np.uint64)
    scale = np.repeat((size >> PLACE_BITS) + 1, size).astype(np.uint64)
    place //= scale
    low = np.uint64((1 << PLACE_BITS) - 1)
    out = np.empty((len(some), sketches), np.int64)
    for k, seed in enumerate(mix(np.arange(sketches, dtype=np.uint64) + np.uint64(1))):
        hashed = (values ^ seed) * (seed | np.uint64(1))
        hashed = (hashed ^ (hashed >> np.uint64(32))) & ~low | place
        least = []
        for turn in range(kept):
            least.append(np.minimum.reduceat(hashed, begins))
            if turn < kept - 1:
                hashed[hashed == least[-1][doc]] = LAST
        least = np.stack(least, 1)
        in_order = np.take_along_axis(least, np.argsort(least & low, 1, kind="stable"), 1) & ~low
        key = np.full(len(some), seed)
        for column in in_order.T:
            key = mix(key + column)
        out[:, k] = key.view(np.int64)
    return out, some


def all_sketches(texts: pa.Array, words: Words) -> pa.Array:
    """A list for each text: its sketches, then those for short texts if it is one."""
    short = np.flatnonzero(np.diff(words.first) <= SHORT_WORDS)
    found, some = order_sketches(words, *RUNS)
    more, at = order_sketches(words_of(texts.take(pa.array(short))), *SHORT_RUNS)
    size = np.zeros(len(texts) + 1, np.int32)
    size[some + 1] = found.shape[1]
    size[short[at] + 1] += more.shape[1]
    offsets = np.cumsum(size).astype(np.int32)
    keys = np.empty(offsets[-1], np.int64)
    keys[offsets[some][:, None] + np.arange(found.shape[1])] = found
    keys[offsets[short[at]][:, None] + found.shape[1] + np.arange(more.shape[1])] = more
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys))


def within_band(a: list[np.ndarray], b: list[np.ndarray], band: int) -> np.ndarray:
    """Edit distances of the pairs of word sequences, right wherever they are at most ``band``."""
    n_a, n_b = np.array([len(x) for x in a]), np.array([len(x) for x in b])
    rows, width = n_a.max(), 2 * band + 1
    left = np.zeros((len(a), rows), np.uint32)
    right = np.zeros((len(b), rows + 2 * width), np.uint32)  # shifted by the band
    for k, (x, y) in enumerate(zip(a, b)):
        left[k, :len(x)] = x
        y = y[:right.shape[1] - band]
        right[k, band:band + len(y)] = y
    shift = np.arange(width, dtype=np.int32)
    far = np.int32(1 << 28)
    column = shift - band
    cost = np.where(column >= 0, column, far).astype(np.int32)[None].repeat(len(a), 0)
    out = np.where(n_a == 0, n_b, far)
    for i in range(1, rows + 1):
        here = column + i  # columns of this row; 0 is the start of b
        change = cost + (left[:, i - 1, None] != right[:, i - 1:i - 1 + width])
        change[:, here <= 0] = far
        change[:, :-1] = np.minimum(change[:, :-1], cost[:, 1:] + 1)
        if i <= band:
            change[:, band - i] = i
        change[:, here < 0] = far
        cost = (np.minimum.accumulate(change - shift, 1) + shift).astype(np.int32)
        done = np.flatnonzero(n_a == i)
        end = n_b[done] - i + band
        ok = (end >= 0) & (end < width)
        out[done[ok]] = cost[done[ok], end[ok]]
    return out


def own_words(a: np.ndarray, b: np.ndarray) -> int:
    """The words that one sequence has beyond the other's, counting repeats: a least edit distance."""
    _, word = np.unique(np.concatenate([a, b]), return_inverse=True)
    more = np.bincount(word[:len(a)], minlength=len(word)) - np.bincount(word[len(a):], minlength=len(word))
    return max(more[more > 0].sum(), -more[more < 0].sum())


def within(a: list[np.ndarray], b: list[np.ndarray], limit: np.ndarray) -> np.ndarray:
    """Whether the edit distance of each pair is at most its ``limit``.

    An alignment within any band shows that a pair is close enough, so the band starts narrow. It
    grows fourfold for the other pairs, without those that have too many words of their own.
    """
    out = np.zeros(len(a), bool)
    todo, band = np.flatnonzero(np.abs([len(x) - len(y) for x, y in zip(a, b)]) <= limit), 8
    length = np.array([len(x) for x in a])
    while len(todo):
        todo = todo[np.argsort(length[todo], kind="stable")]
        for at in np.array_split(todo, max(1, len(todo) * (2 * band + 1) // CELLS)):
            widest = min(band, int(limit[at].max()))
            out[at] = within_band([a[k] for k in at], [b[k] for k in at], widest) <= limit[at]
        todo = todo[~out[todo] & (limit[todo] > band)]
        if band == 8:
            todo = todo[np.array([own_words(a[k], b[k]) for k in todo], int) <= limit[todo]]
        band *= 4
    return out


def components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Give every node the smallest node that links connect it with: (node, label).

    Each step takes the neighbours' smallest label and then that label's own; the tables are
    written after each, so a lost executor costs one step.
    """
    links = staged(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    labels = nodes.select("node", F.col("node").alias("label"))
    if links.isEmpty():
        return labels
    part = staged(links.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node")), "labels")
    while True:
        near = links.join(part, links["b"] == part["node"]).groupBy("a").agg(F.min("label").alias("near"))
        step = part.join(near, part["node"] == near["a"]).select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("via"))
        jump = part.select(F.col("node").alias("via"), F.col("label").alias("beyond"))
        new = staged(step.join(jump, "via").select("node", "old", F.least("via", "beyond").alias("label")), "labels")
        part = new.select("node", "label")
        if new.where("old <> label").isEmpty():
            break
    return labels.select("node").join(part, "node", "left").select("node", F.coalesce("label", "node").alias("label"))


def word_lists(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The words (node, words) of the texts with these hashes, as 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = words_of(part.column("text"))
                yield pa.record_batch([part.column("node"), binaries(found.hashes.astype(np.uint32), found.first)], ["node", "words"])

    texts = docs.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("node"), "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(FIRST_ID)).alias("id"))
    # Of equal texts, the one with the smallest doc_id is read.
    first = staged(texts.groupBy("node").agg(F.min("id").alias("id")).join(nodes, "node", "left_semi"), "first-texts")
    kept = join_small(texts, first, ["node", "id"], "inner").select("node", "text")
    return staged(kept.mapInArrow(run, "node long, words binary").dropDuplicates(["node"]), "words")


def near(a: list[np.ndarray], b: list[np.ndarray], similarity: float) -> np.ndarray:
    """Whether the edit similarity of each pair of word sequences is high enough."""
    longer = np.array([max(len(x), len(y)) for x, y in zip(a, b)])
    return within(a, b, np.floor((1 - similarity) * longer + 1e-9).astype(int))


def verified(pairs: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of text hashes whose texts' edit similarity in words is high enough."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "words_a"):
                a, b = ([np.frombuffer(x, np.uint32) for x in part.column(c).to_pylist()] for c in ("words_a", "words_b"))
                yield pa.record_batch([part.column("a"), part.column("b")], ["a", "b"]).filter(pa.array(near(a, b, similarity)))

    pairs = staged(pairs, "candidates")
    table = word_lists(docs, pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    side = lambda name: table.select(F.col("node").alias(name), F.col("words").alias(f"words_{name}"))
    # These few bytes take long to compare, so they are not put together into fewer tasks.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pairs.join(side("a"), "a").join(side("b"), "b").repartition(tasks, "a", "b").mapInArrow(align, "a long, b long")


def across_groups(members: DataFrame) -> DataFrame:
    """The members of the buckets (``key``) in which several groups (``label``) meet."""
    several = members.groupBy("key").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x <> y").select("key")
    return members.join(several, "key")


def shared_buckets(members: DataFrame) -> DataFrame:
    """The members of the buckets (``key``) in which several groups (``label``) meet, and whether these
    are ``crowded``."""
    met = staged(across_groups(members), "shared-buckets")
    sizes = met.groupBy("key", "label").agg(F.count("*").cast("double").alias("n")).groupBy("key").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("within"))
    meetings = F.col("n") * F.col("n") - F.col("within")
    return met.join(sizes.select("key", (meetings > CROWD * F.col("n")).alias("crowded")), "key")


def numbered_words(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts, where repeats in a text differ; each word's text; and the texts' sizes."""
    size = np.array([len(x) // 4 for x in words], int)
    doc = np.repeat(np.arange(len(words)), size)
    return occurrences(np.frombuffer(b"".join(words), np.uint32).astype(np.uint64), doc), doc, size


def rare_words(texts: DataFrame, similarity: float) -> DataFrame:
    """The rarest words of every text (node, words) as ``keys``: similar texts have one in common.

    At most ``1 - similarity`` of the longer text's words are not in the other one. So if all texts'
    words are put in the same order, the first words of both, one more than that share, have a word in
    common. This holds for any order. Words that are rare in a sample of the texts come first, since
    they bring the fewest texts together.
    """
    sample = texts.orderBy("node").limit(SAMPLED_TEXTS).select(F.substring("words", 1, 4 * SAMPLED_WORDS).alias("words"))
    known, times = np.unique(numbered_words([bytes(r.words) for r in sample.collect()])[0], return_counts=True)
    known, times = np.append(known[times > 1], LAST), np.append(times[times > 1], 0)
    limit = 4 * PART_WORDS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "words", limit):
                word, doc, size = numbered_words(part.column("words").to_pylist())
                at = np.searchsorted(known, word)
                order = np.lexsort((word, np.where(known[at] == word, times[at], 0), doc))
                most = np.minimum(np.floor((1 - similarity) * size + 1e-9).astype(int) + 1, size)
                place = np.arange(len(word)) - np.repeat(np.cumsum(size) - size, size)
                keys = word[order[place < most[doc]]].view(np.int64)
                offsets = pa.array(np.append(0, np.cumsum(most)), pa.int32())
                yield pa.record_batch([part.column("node"), pa.ListArray.from_arrays(offsets, pa.array(keys))], ["node", "keys"])

    return texts.mapInArrow(run, "node long, keys array<long>")


def by_rare_words(crowd: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Buckets (key, node, label) in which all similar texts of different groups in ``crowd`` meet.

    Two texts that have one of the words ``before`` in common have met in that word's bucket.
    """
    words = rare_words(word_lists(docs, crowd.select("node")), similarity).select("node", "keys", F.posexplode("keys").alias("place", "key"))
    before = F.slice("keys", F.greatest(F.col("place") - WORDS_BEFORE + 1, F.lit(1)), F.least("place", F.lit(WORDS_BEFORE)))
    return across_groups(words.select("key", "node", before.alias("before")).join(crowd, "node")).select("key", "node", "label", "before")


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Group documents whose words differ by few edits.

    Returns one row per document: doc_id, text_hash, class_key (equal within a group) and class_id
    (the group's smallest doc_id; NULL if none has one). NULL counts as an empty text; texts
    without words are grouped with equal texts only. A group is all that links connect. The least
    ``similarity`` must be above 0.5.
    """
    if not 0.5 < similarity <= 1:
        raise ValueError("similarity must be above 0.5 and at most 1")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = words_of(part.column("text"))
                keys = all_sketches(part.column("text"), words)
                yield pa.record_batch([part.column("doc_id"), part.column("text_hash"), pa.array(np.diff(words.first)),
                                       *word_signatures(words, similarity), keys], ["doc_id", "text_hash", *TRAITS, "sketches"])

    text = F.coalesce("text", F.lit(""))
    rows = staged(docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_hash"), text.alias("text")).mapInArrow(
        run, "doc_id long, text_hash long, n_words long, signature array<long>, halved long, sketches array<long>"),
        "sketches")
    nodes = staged(rows.groupBy(F.col("text_hash").alias("node")).agg(
        *[F.first(c).alias(c) for c in (*TRAITS, "sketches")]), "texts")
    # One shuffle serves the pivots and the join with them. Keys of different sketches differ.
    members = nodes.select("node", F.explode("sketches").alias("key")).repartition("key")
    pivots = members.groupBy("key").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).where("pivot <> last").drop("last")
    members = staged(members.join(pivots.hint("merge"), "key"), "buckets")
    first = members.where("node <> pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    traits, nodes = nodes.select("node", *TRAITS), nodes.select("node")
    links = staged(verified(likely(first, traits, similarity), docs, similarity), "pivot-links")
    labels = staged(components(nodes, links), "components")
    # What shares a bucket with another group: all pairs across groups that lengths allow.
    grouped = members.select("key", "node").join(labels, "node")
    met = staged(shared_buckets(grouped), "split-buckets")
    crowd = met.where("crowded").select("node", "label").distinct()
    met = met.where("not crowded").select("key", "node", "label", F.array().cast("array<long>").alias("before"))
    met = met.unionByName(by_rare_words(crowd, docs, similarity))
    met = staged(met.join(traits.select("node", "n_words"), "node"), "meetings")
    a, b = (met.select("key", *[F.col(c).alias(f"{c}_{side}") for c in ("node", "label", "before", "n_words")]) for side in "ab")
    across = a.join(b, "key").where((F.col("node_a") < F.col("node_b")) & (F.col("label_a") != F.col("label_b"))
                                    & (F.least("n_words_a", "n_words_b") >= similarity * F.greatest("n_words_a", "n_words_b"))
                                    & ~F.arrays_overlap("before_a", "before_b"))
    across = across.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()
    more = staged(verified(likely(across, traits, similarity), docs, similarity), "more-links")
    if not more.isEmpty():
        labels = staged(components(nodes, links.unionByName(more)), "components")
    found = rows.select("doc_id", "text_hash").join(labels, rows["text_hash"] == labels["node"]).drop("node")
    smallest = found.groupBy("label").agg(F.min("doc_id").alias("class_id"))
    return found.join(smallest, "label").select("doc_id", "text_hash", F.col("label").alias("class_key"), "class_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by its smallest doc_id."""
    return near_duplicates(read_documents(spark, folder)).select("doc_id", "class_id")
