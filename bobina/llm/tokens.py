"""Byte-level BPE encoding of whole texts inside Spark tasks.

A byte-level BPE cuts a text into pieces (a run of letters, of digits or of other signs, each with
the blank before it, or a run of white space) and encodes every piece by itself. Here numpy finds
the pieces of all texts of a slice at once, and the ``tokenizers`` library's model encodes each
distinct piece; every worker keeps the ids of the short ones. The vocabulary's added tokens, such as
``<|endoftext|>``, are cut out first: each is one id, and the texts around it are encoded apart.
"""

from __future__ import annotations

import os
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from bobina.llm.words import mix, powers, slices

MAX_CACHED = 1_000_000
MAX_CACHED_LENGTH = 32
BLANK, SPACE, LETTER, DIGIT, SIGN, UNKNOWN = range(6)
SPACES = [*range(0x09, 0x0E), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
SUFFIXES = ("s", "t", "m", "d", "re", "ve", "ll")


def default_tokenizer() -> str:
    """The 50k byte-level vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=1)
def kinds() -> np.ndarray:
    """The kind of every code point; those that Python's Unicode tables lack are yet unknown."""
    kind = {"L": LETTER, "N": DIGIT}
    names = (unicodedata.category(chr(c)) for c in range(sys.maxunicode + 1))
    table = np.fromiter((UNKNOWN if name == "Cn" else kind.get(name[0], SIGN) for name in names),
                        np.uint8, sys.maxunicode + 1)
    table[SPACES] = SPACE
    table[0x20] = BLANK
    return table


def piece_starts(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where pieces begin in the code points of several texts; ``first`` holds where texts begin."""
    kind = kinds()[points]
    space = kind <= SPACE
    opens = np.zeros(len(points) + 1, bool)
    opens[first] = True
    opens[-1] = True
    before, after = np.roll(kind, 1), np.append(space[1:], True) | opens[1:]
    # A visible sign begins a piece after a sign of another kind, unless a single blank leads it;
    # a space begins one after a visible sign, or when it is the last before a visible sign.
    begins = np.where(space, (before > SPACE) | ~after, (before != kind) & (before != BLANK)) | opens[:-1]
    quotes = np.flatnonzero((points == 0x27) & begins)
    for at in quotes.tolist():  # 's, 't, 're ... are pieces of their own
        for suffix in SUFFIXES:
            end = at + 1 + len(suffix)
            if end <= len(points) and not opens[at + 1:end].any() and points[at + 1:end].tolist() == [*map(ord, suffix)]:
                begins[at + 1:end] = False
                if end < len(points) and kind[end] > SPACE:
                    begins[end] = True
                break
    return np.flatnonzero(begins)


class Encoder:
    """Encodes slices of texts with one vocabulary."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        if "ByteLevel" not in str(tokenizer.pre_tokenizer) or tokenizer.normalizer:
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        added = tokenizer.get_added_tokens_decoder()
        if any(token.single_word or token.lstrip or token.rstrip for token in added.values()):
            raise ValueError(f"{path} has added tokens that depend on the text around them")
        self.added = {token.content: id for id, token in added.items()}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.cuts = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if added else None
        self.dtype = np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.model = tokenizer.model
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.code = "H" if self.dtype.itemsize == 2 else "I"
        # The vocabulary writes bytes as characters; visible ones stand for themselves.
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in shown]
        self.letters = {b: b for b in shown} | {b: 256 + k for k, b in enumerate(hidden)}
        self.known: dict[int, bytes] = {}

    def piece(self, text: str) -> bytes:
        written = text.encode().decode("latin-1").translate(self.letters)
        return array(self.code, [token.id for token in self.model.tokenize(written)]).tobytes()

    def learn_kinds(self, points: np.ndarray) -> None:
        """Ask the library for the kind of code points that Python's tables lack."""
        for point in np.unique(points[kinds()[points] == UNKNOWN]).tolist():
            joins = [kind for kind, lead in ((LETTER, "a"), (DIGIT, "1")) if len(self.split(lead + chr(point))) == 1]
            kinds()[point] = joins[0] if joins else SIGN

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row and the n + 1 offsets between texts; NULL has no ids."""
        texts = [text or "" for text in texts.to_pylist()]
        if not self.cuts or not any(map(self.cuts.search, texts)):
            return self.encode_plain(texts)
        parts = [self.cuts.split(text) for text in texts]  # every second part is an added token
        ids, offsets = self.encode_plain([part for cut in parts for part in cut[::2]])
        last = np.cumsum([len(cut) // 2 + 1 for cut in parts])  # plain parts up to each text's end
        inner = np.setdiff1d(np.arange(1, last[-1]), last)
        added = np.array([self.added[part] for cut in parts for part in cut[1::2]], self.dtype)
        ends = np.concatenate([[0], last])
        before = np.concatenate([[0], np.cumsum([len(cut) // 2 for cut in parts])])
        return np.insert(ids, offsets[inner], added), offsets[ends] + before

    def encode_plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for texts without added tokens."""
        lengths = np.array([len(text) for text in texts])
        joined = "".join(texts)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        if not len(points):
            return np.zeros(0, self.dtype), np.zeros(len(texts) + 1, np.int64)
        self.learn_kinds(points)
        first = np.concatenate([[0], np.cumsum(lengths)])
        start = piece_starts(points, first[:-1][lengths > 0])
        stop = np.append(start[1:], len(points))
        up, down = powers(len(points) + 1)
        total = np.zeros(len(points) + 1, np.uint64)
        np.cumsum((points + np.uint64(1)) * up[:-1], out=total[1:])
        hashes = mix((total[stop] - total[start]) * down[start])
        order = np.argsort(hashes)
        distinct = hashes[order]
        new = np.append(True, distinct[1:] != distinct[:-1])
        distinct, at = distinct[new], order[new]
        place = np.empty(len(order), np.int64)
        place[order] = np.cumsum(new) - 1
        ids = [self.known.get(h) for h in distinct.tolist()]
        for k in [k for k, found in enumerate(ids) if found is None]:
            a, b = start[at[k]], stop[at[k]]
            ids[k] = self.piece(joined[a:b])
            if b - a <= MAX_CACHED_LENGTH:
                self.known[int(distinct[k])] = ids[k]
        if len(self.known) > MAX_CACHED:
            self.known.clear()
        size = np.array([len(x) for x in ids]) // self.dtype.itemsize
        begin = np.cumsum(size) - size
        flat = np.frombuffer(b"".join(ids), self.dtype)
        n = size[place]
        ends = np.concatenate([[0], np.cumsum(n)])
        out = flat[np.arange(ends[-1]) + np.repeat(begin[place] - ends[:-1], n)]
        return out, ends[np.searchsorted(start, first)]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a vocabulary file, kept between tasks."""
    return Encoder(path)


def encoded(batches: Iterator[pa.RecordBatch], column: str, path: str,
            ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Every slice of rows with the ids of its texts and their offsets."""
    for batch in batches:
        for part in slices(batch, column):
            yield part, *encoder(path).encode(part.column(column))
