"""Words and word shingles of a batch of texts as numpy arrays.

A word is a run of characters other than blank, tab, line feed, vertical tab, form feed and
carriage return. Words are hashed from their UTF-8 bytes, all texts of a slice at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Letters in lower case; every other ASCII character separates words.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[:128] = [ord(chr(c).lower()) if chr(c).isalpha() else 0x20 for c in range(128)]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i < n."""
    if len(_powers[0]) < n:
        inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
        for k, base in enumerate((BASE, inverse)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the n + 1 offsets between them; NULL is an empty text."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """``hashes[first[d]:first[d + 1]]`` are the words of text ``d``; ``start`` and ``stop`` are
    their places in ``data``."""

    data: np.ndarray
    first: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    hashes: np.ndarray

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def folded(data: np.ndarray) -> np.ndarray:
    """Letters without case: ASCII, and the Latin letters that UTF-8 writes with a first byte C3."""
    out = FOLD[data]
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    accented = accented[(data[accented] < 0x9F) & (data[accented] != 0x97)]
    out[accented] |= 0x20
    return out


def words_of(texts: pa.Array, fold: bool = False) -> Words:
    """The words of all texts; with ``fold``, runs of letters without case."""
    data, offsets = utf8(texts)
    data = folded(data) if fold else data
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~IS_SPACE[data]
    begins = inside[1:-1] & ~inside[:-2]
    begins[offsets[:-1][np.diff(offsets) > 0]] |= inside[1:-1][offsets[:-1][np.diff(offsets) > 0]]
    start = np.flatnonzero(begins)
    ends = inside[1:-1] & ~inside[2:]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    ends[last] |= inside[1:-1][last]
    stop = np.flatnonzero(ends) + 1
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up[:-1], out=total[1:])
    hashes = mix((total[stop] - total[start]) * down[start])
    return Words(data, np.searchsorted(start, offsets), start, stop, hashes)


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the n + 1 offsets of each text's runs. A text with
    fewer words has one run of all its words; a text without words has none."""
    n_words = np.diff(words.first)
    count = np.where(n_words == 0, 0, np.maximum(n_words - size + 1, 1))
    first = np.concatenate([[0], np.cumsum(count)])
    start = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], count)
    stop = np.repeat(words.first[1:], count)
    short = bool((count * size > 0).any() and (n_words[n_words > 0] < size).any())
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    total = np.zeros(len(start), np.uint64)
    for k in range(size):
        part = padded[start + k] * np.uint64(2 * k + 3)
        total += np.where(start + k < stop, part, np.uint64(0)) if short else part
        total = mix(total) if k == size // 2 else total
    return mix(total), first


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes in ``column`` each, so that working
    arrays stay small; a longer value stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    at = 0
    while at < len(sizes):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def binaries(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value for each run ``flat[offsets[i]:offsets[i + 1]]``."""
    at = np.ascontiguousarray(offsets * flat.itemsize, np.int64)
    wide = pa.Array.from_buffers(pa.large_binary(), len(at) - 1,
                                 [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(flat))])
    return wide.cast(pa.binary())
