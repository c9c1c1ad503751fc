"""Piece ids and decoded texts against the sentencepiece library, on texts made up for the test."""

import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from bobina.llm import sentence_pieces
from bobina.llm.sentence_pieces import decode_pieces, default_model, encode_pieces, piece_model

TEXTS = ["", None, " ", "  ", "a", " a  b\r\n\xa0c ", "▁x ▁▁", "\x00\x01", "<s> </s> <unk> <0x41>", "日本語のテキスト、漢字", "é é ﬁ",
         "\U0001F642\U0001F642 ok \U0001F468‍\U0001F469", "x" * 3000, "aaaa" * 50 + "b", " " * 100 + "x" + " " * 37, "the same", "the same",
         "Ünïcödé wörds and the tokenization of 1234567890 numbers", "� ﻿", "long text of words " * 90000]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=default_model())


def noise(library, n):
    random.seed(5)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.get_piece_size())]
    texts = ["".join(random.choices(pieces, k=random.randint(1, 12))) for _ in range(n)]
    texts += ["".join(random.choices("abcdeinorst ", k=random.randint(1, 60))) for _ in range(n)]
    texts += ["".join(random.choices("  a\t\n=-", k=random.randint(1, 60))) for _ in range(n)]
    return texts + ["".join(map(chr, random.choices(range(1, 0x3000), k=random.randint(1, 20)))) for _ in range(n)]


def test_equals_library(library):
    texts = TEXTS + noise(library, 5000)
    ids, offsets = piece_model(default_model()).encode(pa.array(texts))
    expected = library.encode([text or "" for text in texts], add_bos=True, add_eos=True, num_threads=1)
    for text, a, b, want in zip(texts, offsets, offsets[1:], expected):
        assert ids[a:b].tolist() == want, repr(text[:80])
    decoded = piece_model(default_model()).decode(ids, offsets).to_pylist()
    assert decoded == [library.decode(want) for want in expected]


def test_decodes_any_ids(library):
    random.seed(6)
    rows = [random.choices(range(library.get_piece_size()), k=4) + random.choices(range(3, 259), k=5) for _ in range(500)]
    rows += [[], [1, 2], [0], [35, 35], [259, 28705], [230, 154]]
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])])
    found = piece_model(default_model()).decode(np.array(sum(rows, []), np.uint32), offsets).to_pylist()
    assert found == [library.decode(r) for r in rows]


def test_long_texts_in_parts(library, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "CHUNK", 50)
    texts = ["", *noise(library, 50), "y" * 400, "", "some words " * 40]
    ids, offsets = piece_model(default_model()).encode(pa.array(texts))
    expected = library.encode(texts, add_bos=True, add_eos=True)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == expected


def test_round_trip_in_spark(spark, library):
    rows = [(k, text, b"x") for k, text in enumerate(TEXTS)] + [(None, "no id", None), (4, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids binary").repartition(3)
    found = decode_pieces(encode_pieces(docs)).collect()
    assert len(found) == len(rows)
    wanted = {(k, (text or "").replace("▁", " ")) for k, text, _ in rows}
    assert {(r.doc_id, r.text) for r in found} == wanted
    assert all(np.frombuffer(r.ids, "<u4")[[0, -1]].tolist() == [1, 2] for r in found)
    assert decode_pieces(encode_pieces(docs.limit(0))).count() == 0
