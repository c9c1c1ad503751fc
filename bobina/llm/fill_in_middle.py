"""Rearrange texts for fill-in-the-middle training.

A text is cut at two random places between its units (words of ASCII letters, or other single
characters) into prefix, middle and suffix, which are written in another order behind markers. Where
units begin is kept as a learned index: a few line segments predict the place of the k-th unit to
within an error bound, and one stored byte for each unit corrects the prediction exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bobina.llm.corpus import read_documents
from bobina.llm.words import slices, utf8

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
ERROR = 126  # a residual of one place more still fits a signed byte
STRETCH = 1024
IS_LETTER = np.zeros(256, bool)
IS_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


class PlaceIndex:
    """Ascending places by rank: line segments that miss no place by more than ``ERROR``, and what
    each one misses it by."""

    def __init__(self, places: np.ndarray):
        first, slope, at = [], [], 0
        while at < len(places):
            size, n = STRETCH, 0
            while True:  # the longest run of places that one line through the first can serve
                rise = (places[at + 1:at + size] - places[at]).astype(np.float64)
                step = np.arange(1, len(rise) + 1)
                least = np.maximum.accumulate((rise - ERROR) / step)
                most = np.minimum.accumulate((rise + ERROR) / step)
                n = int(np.searchsorted(least > most, True))
                if n < len(rise) or at + size >= len(places):
                    break
                size *= 4
            first.append(at)
            slope.append((least[n - 1] + most[n - 1]) / 2 if n else 0.0)
            at += n + 1
        self.first, self.slope = np.array(first, np.int64), np.array(slope)
        self.base = places[self.first] if first else np.zeros(0, np.int64)
        self.missed = np.zeros(0, np.int8)
        parts = [self.missed]
        for at in range(0, len(places), 1 << 20):
            ranks = np.arange(at, min(at + (1 << 20), len(places)))
            parts.append((places[ranks] - self.predicted(ranks)).astype(np.int8))
        self.missed = np.concatenate(parts)

    def predicted(self, ranks: np.ndarray) -> np.ndarray:
        line = np.searchsorted(self.first, ranks, "right") - 1
        return self.base[line] + np.floor(self.slope[line] * (ranks - self.first[line])).astype(np.int64)

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        return self.predicted(ranks) + self.missed[ranks]


def index_units(data: np.ndarray, offsets: np.ndarray) -> tuple[PlaceIndex, np.ndarray]:
    """An index of where units begin in the bytes of several texts (and of the end), and the n + 1
    ranks of each text's first unit."""
    begins = (data & 0xC0) != 0x80
    letter = IS_LETTER[data]
    begins[1:] &= ~(letter[1:] & letter[:-1])
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    places = np.append(np.flatnonzero(begins), len(data))
    return PlaceIndex(places), np.searchsorted(places[:-1], offsets)


def cut_texts(docs: DataFrame) -> DataFrame:
    """Cut ``text`` after the smaller and the larger of ``cut_a`` and ``cut_b`` modulo n + 1 units:
    every other column, the number n of units, prefix, middle and suffix."""
    kept = [f for f in docs.schema.fields if f.name not in ("text", "cut_a", "cut_b")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = utf8(part.column("text"))
                index, first = index_units(data, offsets)
                n = np.diff(first)
                cuts = np.sort([part.column(c).to_numpy() % (n + 1) for c in ("cut_a", "cut_b")], axis=0)
                places = np.stack([offsets[:-1], *(index[first[:-1] + cut] for cut in cuts)], 1).reshape(-1)
                pieces = pa.Array.from_buffers(pa.large_string(), len(places), [
                    None, pa.py_buffer(np.append(places, len(data)).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
                columns = [part.column(f.name) for f in kept] + [pa.array(n)]
                columns += [pieces.take(pa.array(np.arange(k, len(places), 3))).cast(pa.string()) for k in range(3)]
                yield pa.record_batch(columns, [*(f.name for f in kept), "n", "prefix", "middle", "suffix"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "n long, prefix string, middle string, suffix string"])
    return docs.mapInArrow(run, schema)


def fill_in_middle(docs: DataFrame, seed: int = 1, rearranged_percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """Each document's text rearranged for fill-in-the-middle training.

    Returns doc_id, n (units), form, prefix, middle, suffix and output. The form is 'psm' (prefix,
    suffix, middle), 'spm' (suffix, prefix, middle) or 'plain' for texts left as they are: the given
    share of texts, empty and NULL texts, and texts that hold a marker. The three parts of plain texts
    are NULL. Cuts and forms depend on ``seed`` and doc_id alone, so reruns agree; repeated rows give
    equal results, and rows without doc_id share their draws. Other columns are not read.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda k: F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long")
    marked = F.lit(False)
    for marker in MARKERS:
        marked = marked | F.contains("text", F.lit(marker))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest.alias("digest"))
    form = (F.when((F.col("text") == "") | marked | (draw(2) % 100 >= rearranged_percent), PLAIN)
            .when(draw(3) % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST))
    cut = cut_texts(rows.select("doc_id", form.alias("form"), draw(0).alias("cut_a"), draw(1).alias("cut_b"), "text"))
    moved = F.col("form") != PLAIN
    output = (F.when(F.col("form") == PREFIX_FIRST, F.concat(F.lit(PREFIX), "prefix", F.lit(SUFFIX), "suffix", F.lit(MIDDLE), "middle"))
              .when(F.col("form") == SUFFIX_FIRST, F.concat(F.lit(SUFFIX), "suffix", F.lit(PREFIX), "prefix", F.lit(MIDDLE), "middle"))
              .otherwise(F.concat("prefix", "middle", "suffix")))
    return cut.select("doc_id", "n", "form", *[F.when(moved, F.col(c)).alias(c) for c in ("prefix", "middle", "suffix")],
                      output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` turned into ``output``."""
    parts = F.split(output, "|".join(MARKERS), -1)
    return (F.when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2]))
            .when(form == SUFFIX_FIRST, F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def documents_for_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange the documents: each one's form, the length of its parts and checksums of the output
    and of the text restored from it."""
    done = fill_in_middle(read_documents(spark, folder))
    return done.select(
        "doc_id", "n", "form", F.length("prefix").cast("long").alias("prefix_chars"), F.length("middle").cast("long").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
