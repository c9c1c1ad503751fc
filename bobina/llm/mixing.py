"""Mix sources to target weights along a low-discrepancy schedule, with Spark SQL functions only.

Slots take the points ``i * golden ratio modulo 1``; the interval of the cumulative weights that a
point falls into names the slot's source, so every stretch of the schedule has nearly the target
mix. Each source's documents stand in a random order, are repeated as often as its target needs,
and are cut into as many equal blocks of words as the source has slots; its n-th slot takes its
n-th block.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bobina.llm.corpus import read_documents, staged

GOLDEN = 0.6180339887498949
BLOCK_WORDS = 512
STRETCH = 4096
BUCKETS = 4096


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    marked = F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "x")
    return F.coalesce(F.length(F.translate(marked, " \t\n\v\f\r", "")), F.lit(0)).cast("long")


def targets(sizes: list[int], weights: list[int], most: int) -> list[float]:
    """Share the sum of ``sizes`` by weight; what would exceed ``most`` times a size is shared anew."""
    out, left, free = [0.0] * len(sizes), float(sum(sizes)), list(range(len(sizes)))
    while free:
        unit = left / sum(weights[k] for k in free)
        full = [k for k in free if unit * weights[k] > most * sizes[k]]
        for k in full or free:
            out[k] = float(most * sizes[k]) if full else unit * weights[k]
        if not full:
            break
        left -= sum(out[k] for k in full)
        free = [k for k in free if k not in full]
    return out


def golden_point(slot: Column) -> Column:
    """``slot * GOLDEN`` modulo 1, in two steps so that large slot numbers keep their precision."""
    step = (1 << 24) * GOLDEN % 1
    x = F.floor(slot / (1 << 24)) * F.lit(step) % 1 + slot % (1 << 24) * F.lit(GOLDEN)
    return x - F.floor(x)


def before(df: DataFrame, value: str, group: str, order: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the rows of the group that come earlier."""
    earlier = Window.partitionBy(group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn("before", F.coalesce(F.sum(value).over(earlier), F.lit(0)))


def schedule(spark: SparkSession, goals: list[int]) -> tuple[DataFrame, list[int]]:
    """Slots (slot, source, turn) for sources with these numbers of words, and each source's slots.
    A source too small to be hit gets one slot at the end."""
    total = sum(goals)
    n = math.ceil(total / BLOCK_WORDS)
    bounds, at = [], 0
    for goal in goals[:-1]:
        at += goal
        bounds.append(at / max(total, 1))
    point = golden_point(F.col("slot"))
    source = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda x: x <= point)) if bounds else F.lit(0)
    slots = spark.range(n).select(F.col("id").alias("slot"), F.floor(F.col("id") / STRETCH).alias("stretch"))
    slots = slots.withColumn("source", source)
    counts = before(slots.groupBy("source", "stretch").agg(F.count("*").alias("n")), "n", "source", "stretch")
    own = {r.source: r.n for r in slots.groupBy("source").agg(F.count("*").alias("n")).collect()}
    turn = F.row_number().over(Window.partitionBy("source", "stretch").orderBy("slot")) - 1
    slots = slots.withColumn("turn", turn).join(counts, ["source", "stretch"]).select(
        "slot", "source", (F.col("turn") + F.col("before")).alias("turn"))
    missed = [k for k, goal in enumerate(goals) if goal and k not in own]
    if missed:
        slots = slots.unionByName(spark.createDataFrame([(n + i, k, 0) for i, k in enumerate(missed)],
                                                        "slot long, source int, turn long"))
    return slots, [own.get(k, int(goals[k] > 0)) for k in range(len(goals))]


def mix_sources(docs: DataFrame, most: int = 3) -> tuple[DataFrame, DataFrame]:
    """Mix all documents by the weights 1, 2, 3, 1, ... of their sources in code point order, NULL last.

    No source gives more than ``most`` times its words. Returns the rows (row, doc_id, text_hash,
    source, size, source_size, target) and the blocks' parts (slot, row, first_word, n_words), in
    which a row occurs as often as its words are taken. Texts without words are in no block.
    """
    spark = docs.sparkSession
    rows = staged(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                              F.xxhash64("text").alias("text_hash"), F.col("source").cast("string").alias("source"),
                              count_words(F.col("text")).alias("size")), "sizes")
    # One row for each source.
    sources = sorted(rows.groupBy("source").agg(F.sum("size").alias("size")).collect(),
                     key=lambda r: (r.source is None, r.source or ""))
    wanted = targets([r.size for r in sources], [1 + k % 3 for k in range(len(sources))], most)
    goals = [round(x) for x in wanted]
    slots, own = schedule(spark, goals)
    table = spark.createDataFrame(
        [(r.source, k, r.size, wanted[k], goals[k], own[k]) for k, r in enumerate(sources)],
        "source string, number int, source_size long, target double, goal long, slots long")
    rows = rows.join(F.broadcast(table), rows["source"].eqNullSafe(table["source"])).drop(table["source"])

    order = F.xxhash64("doc_id", "text_hash", F.lit("order"))
    stream = rows.where("size > 0").withColumn("place", order).withColumn("bucket", F.pmod("place", F.lit(BUCKETS)))
    sums = before(stream.groupBy("number", "bucket").agg(F.sum("size").alias("n")), "n", "number", "bucket").drop("n")
    inside = Window.partitionBy("number", "bucket").orderBy("place", "row").rowsBetween(Window.unboundedPreceding, -1)
    stream = stream.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(sums, ["number", "bucket"])
    # Every round of a source's documents that its goal reaches.
    stream = stream.withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(most)))).withColumn(
        "low", F.col("round") * F.col("source_size") + F.col("before") + F.col("inside")).where("low < goal")
    stream = stream.withColumn("high", F.least(F.col("low") + F.col("size"), F.col("goal")))
    # Block b has the words from goal * b div slots on.
    wide = lambda x: x.cast("decimal(19,0)")
    block = lambda word: F.floor(((wide(word) + 1) * wide(F.col("slots")) - 1) / wide(F.col("goal"))).cast("long")
    begin = lambda b: F.floor(wide(b) * wide(F.col("goal")) / wide(F.col("slots"))).cast("long")
    parts = stream.withColumn("turn", F.explode(F.sequence(block(F.col("low")), block(F.col("high") - 1))))
    first, last = F.greatest(F.col("low"), begin(F.col("turn"))), F.least(F.col("high"), begin(F.col("turn") + 1))
    parts = parts.select("row", F.col("number").alias("source"), "turn", (first - F.col("low")).alias("first_word"),
                         (last - first).alias("n_words"))
    return rows.drop("number", "goal", "slots"), parts.join(slots, ["source", "turn"]).select(
        "slot", "row", "first_word", "n_words")


def taken_words(docs: DataFrame) -> DataFrame:
    """The mix by document: doc_id, text_hash, size, source_size, target and taken (words in all
    blocks, repeats counted; 0 if in none)."""
    rows, parts = mix_sources(docs)
    taken = parts.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return rows.join(taken, "row", "left").select("doc_id", "text_hash", "size", "source_size", "target",
                                                  F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    return taken_words(read_documents(spark, folder)).drop("text_hash")
