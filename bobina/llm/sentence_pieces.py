"""SentencePiece BPE encoding and decoding of whole texts inside Spark tasks.

Merging byte pairs gives every prefix of a text one last piece. The table of these last pieces is
filled from left to right: an automaton lists the pieces that end at a place, and the one that stays
apart from the last piece of the prefix before it is right. The ids follow from the table backwards.

Merges never cross bytes that no piece of the vocabulary holds side by side. Texts are cut there, and
each distinct fragment of a slice is encoded once; every worker keeps the ids of the short ones.
"""

from __future__ import annotations

import codecs
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from bobina.llm.corpus import read_documents
from bobina.llm.words import binaries, mix, powers, slices, utf8

BLANK = "▁"  # how the vocabulary writes a blank
CHUNK = 1 << 20
MAX_CACHED = 1_000_000
MAX_CACHED_LENGTH = 32


def default_model() -> str:
    """The 32k piece vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def ragged(begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of runs ``begin[i]:begin[i] + size[i]``, one run after the other, and the n + 1
    offsets between runs."""
    ends = np.concatenate([[0], np.cumsum(size)])
    return np.arange(ends[-1]) + np.repeat(begin - ends[:-1], size), ends


def binary_runs(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values in a row and the n + 1 offsets between them; NULL has none."""
    parts = [value or b"" for value in values.to_pylist()]
    return np.frombuffer(b"".join(parts), np.uint8), np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)])


class PieceModel:
    """Encodes and decodes slices of texts with one vocabulary of merged pieces and byte pieces."""

    def __init__(self, path: str):
        library = SentencePieceProcessor(model_file=path)
        ids = range(library.get_piece_size())
        pieces = {i: library.id_to_piece(i).replace(BLANK, " ") for i in ids
                  if not (library.is_control(i) or library.is_unknown(i) or library.is_unused(i) or library.is_byte(i))}
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(library.is_byte, self.byte_ids)) or library.normalize(" a  ﬁ ") != f"{BLANK * 2}a{BLANK * 2}ﬁ{BLANK}":
            raise ValueError(f"{path} does not leave texts as they are or has no byte pieces")
        self.begin_id, self.end_id = library.bos_id(), library.eos_id()
        self.texts = [pieces.get(i, "") for i in ids]
        # Characters that only occur within pieces take part in merges as well; they get ids of their own.
        self.texts += sorted({c for text in pieces.values() for c in text} - set(pieces.values()))
        self.written = [text.encode() for text in self.texts[:len(ids)]]
        for b, i in enumerate(self.byte_ids):
            self.written[i] = bytes([b])
        self.written[library.unk_id()] = library.decode([library.unk_id()]).encode()
        self.sizes = np.array([len(w) for w in self.written])
        self.leads = np.array([text.startswith(" ") for text in self.texts[:len(ids)]])
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(b"".join(self.written), np.uint8)
        self.side_by_side = np.zeros((256, 256), bool)
        self.side_by_side[:, 0x80:0xC0] = True  # the inner bytes of a character
        for text in pieces.values():
            code = np.frombuffer(text.encode(), np.uint8)
            self.side_by_side[code[:-1], code[1:]] = True
        self.learn_merges({i: library.get_score(i) for i in pieces})
        self.apart: dict[int, bool] = {}
        self.known: dict[int, bytes] = {}

    def learn_merges(self, scores: dict[int, float]) -> None:
        """How every piece comes about: ``turn`` of its last merge (-1: a character) and the pieces it joins."""
        self.turn, self.left, self.right = ([-1] * len(self.texts) for _ in range(3))
        self.merged: dict[str, int] = {}
        ids = {text: i for i, text in enumerate(self.texts) if text}
        order = {score: k for k, score in enumerate(sorted(set(scores.values()), reverse=True))}
        reached = {text: i for text, i in ids.items() if len(text) == 1}
        for i in sorted(scores, key=lambda i: (order[scores[i]], len(self.texts[i]))):
            text = self.texts[i]
            for k in range(1, len(text)):
                a, b = reached.get(text[:k]), reached.get(text[k:])
                if a is not None and b is not None and not self.merge_across(a, b):
                    self.turn[i], self.left[i], self.right[i] = order[scores[i]], a, b
                    self.merged[text] = order[scores[i]]
                    reached[text] = i
                    break
        self.automaton = ahocorasick.Automaton()
        for text, i in reached.items():
            self.automaton.add_word(text, (i, len(text)))
        self.automaton.make_automaton()

    def merge_across(self, a: int, b: int) -> bool:
        """Whether merging the text of two adjacent pieces would join something across their border.

        Goes back in time: the later of the two last merges is undone, and the symbols then side by
        side are looked up. Of merges with the same turn the left one is first.
        """
        texts, merged, turn = self.texts, self.merged, self.turn
        across = merged.get(texts[a] + texts[b])
        if across is not None:
            return True
        while turn[a] >= 0 or turn[b] >= 0:
            if turn[a] > turn[b]:
                undone, a = turn[a], self.right[a]
                across = merged.get(texts[a] + texts[b])
                if across is not None and across < undone:
                    return True
            else:
                undone, b = turn[b], self.left[b]
                across = merged.get(texts[a] + texts[b])
                if across is not None and across <= undone:
                    return True
        return False

    def fragment(self, text: str) -> bytes:
        """The ids of a text without regard to what is around it."""
        last = [-1] * (len(text) + 1)  # the last piece of each prefix; -1: a character in no piece
        apart = self.apart
        for end, (piece, length) in self.automaton.iter(text):
            if last[end + 1] < 0:
                before = last[end + 1 - length]
                if before >= 0:
                    pair = before << 32 | piece
                    fits = apart.get(pair)
                    if fits is None:
                        fits = apart[pair] = not self.merge_across(before, piece)
                    if not fits:
                        continue
                last[end + 1] = piece
        ids, at = [], len(text)
        while at:
            piece = last[at]
            if 0 <= piece < len(self.written):
                ids.append(piece)
                at -= len(self.texts[piece])
            else:
                at -= 1
                ids += [self.byte_ids[b] for b in reversed(text[at].encode())]
        if len(apart) > MAX_CACHED:
            apart.clear()
        return array("I", reversed(ids)).tobytes()

    def encode_bytes(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts given as bytes, and the n + 1 offsets between them."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        begins = np.append(True, ~self.side_by_side[data[:-1], data[1:]])
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        start = np.flatnonzero(begins)
        stop = np.append(start[1:], len(data))
        up, down = powers(len(data) + 1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * up[:-1], out=total[1:])
        distinct, at, place = np.unique(mix((total[stop] - total[start]) * down[start]), return_index=True, return_inverse=True)
        found = [self.known.get(h) for h in distinct.tolist()]
        for k in [k for k, ids in enumerate(found) if ids is None]:
            a, b = start[at[k]], stop[at[k]]
            found[k] = self.fragment(data[a:b].tobytes().decode())
            if b - a <= MAX_CACHED_LENGTH:
                self.known[int(distinct[k])] = found[k]
        if len(self.known) > MAX_CACHED:
            self.known.clear()
        size = np.array([len(ids) for ids in found]) // 4
        runs, ends = ragged((np.cumsum(size) - size)[place], size[place])
        return np.frombuffer(b"".join(found), np.uint32)[runs], ends[np.searchsorted(start, offsets)]

    def chunks(self, data: np.ndarray) -> np.ndarray:
        """Cut long bytes about every ``CHUNK`` bytes, where no merge can cross."""
        cuts = [0]
        while cuts[-1] < len(data):
            at = min(cuts[-1] + CHUNK, len(data))
            while at < len(data) and self.side_by_side[data[at - 1], data[at]]:
                at += 1
            cuts.append(at)
        return np.array(cuts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each between the begin and the end id, and the n + 1 offsets between texts."""
        prepared = [f" {text.replace(BLANK, ' ')}" if text else "" for text in texts.to_pylist()]
        data, offsets = utf8(pa.array(prepared, pa.large_string()))
        cuts = self.chunks(data)
        marks = np.unique(np.concatenate([offsets, cuts]))
        ids, ends = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
        for a, b in zip(cuts, cuts[1:]):
            part, part_ends = self.encode_bytes(data[a:b], marks[(marks >= a) & (marks <= b)] - a)
            ids.append(part)
            ends.append(part_ends[1:] + ends[-1][-1])
        ends = np.concatenate(ends)[np.searchsorted(marks, offsets)]
        borders = np.stack([ends[:-1], ends[1:]], 1).reshape(-1)
        around = np.tile(np.array([self.begin_id, self.end_id], np.uint32), len(prepared))
        return np.insert(np.concatenate(ids), borders, around), ends + 2 * np.arange(len(ends))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The texts of ids; bytes that form no character become one replacement sign each."""
        size = self.sizes[ids]
        runs, ends = ragged(self.begins[ids], size)
        letters, places = self.letters[runs], ends[offsets]
        # The blank that encoding puts before a text goes again.
        begin = places[:-1][places[1:] > places[:-1]]
        led = begin[self.leads[ids[np.searchsorted(ends, begin, "right") - 1]]]
        places = places - np.searchsorted(led, places)
        texts = binaries(np.delete(letters, led), places)
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([text.decode(errors="sign_for_each") for text in texts.to_pylist()], pa.string())


codecs.register_error("sign_for_each", lambda error: ("\ufffd" * (error.end - error.start), error.end))


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """The worker's model for a vocabulary file, kept between tasks."""
    return PieceModel(path)


def encode_pieces(docs: DataFrame, model: str | None = None) -> DataFrame:
    """doc_id and the ids of each whole text as little-endian unsigned 32-bit integers, between the
    vocabulary's begin and end id. NULL and empty texts have those two alone; repeated rows all stay."""
    path = model or default_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                ids, offsets = piece_model(path).encode(part.column("text"))
                yield pa.record_batch([part.column("doc_id"), binaries(ids.astype("<u4"), offsets)], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary")


def decode_pieces(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """doc_id, ids and the text that the ids stand for; NULL and empty ids give an empty text."""
    path = model or default_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "ids"):
                data, offsets = binary_runs(part.column("ids"))
                texts = piece_model(path).decode(data.view("<u4"), offsets // 4)
                yield pa.record_batch([part.column("doc_id"), part.column("ids"), texts], ["doc_id", "ids", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(run, "doc_id long, ids binary, text string")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the documents and decode them again: each one's number of ids and both checksums."""
    decoded = decode_pieces(encode_pieces(read_documents(spark, folder)))
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
