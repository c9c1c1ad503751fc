"""Token files and packing against the tokenizers library, on small texts made up for the test."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from bobina.llm.packing import cut, pack_documents, packed_documents
from bobina.llm.token_files import encode_documents, pack_ranks, read_token_files, unpack_ranks, write_token_files
from bobina.llm.tokens import default_tokenizer, encoder

TEXTS = ["", " ", "a  b", "a \nb", " x", "x ", "a  \n", "a\x1c c  \x1d d", "it's we'll don't't", "'rex x''s 's",
         "\n's \n're", "'", "日本 語  x", "<|endoftext|> x", "a <|endoftext|> x", "<|endoftext|>",
         "a<|endoftext|><|endoftext|>  b <|endoftext|", "é\u0085 \u0085x", "\U0001F642\U0001F642 ok", "12a' s",
         "the same text", "the same text", "long text " * 30000, "Ᲊ Ɤ1"]


def library_ids(texts):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "x") for k, text in enumerate(TEXTS)] + [(30, None, "y"), (None, "no id", None), (5, TEXTS[5], "z")]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(4)


def test_encoder_equals_library():
    ids, offsets = encoder(default_tokenizer()).encode(pa.array([*TEXTS, None]))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == library_ids([*TEXTS, None])


def test_rank_coding_round_trip():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    for n in range(len(ranks) + 1):
        assert unpack_ranks(*pack_ranks(ranks[:n]), n).tolist() == ranks[:n].tolist()


def test_token_files_round_trip(spark, docs, scratch):
    write_token_files(docs, f"{scratch}/files", default_tokenizer())
    found = read_token_files(spark, f"{scratch}/files").orderBy("start").collect()
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    assert [r.doc_id for r in found] == [r.doc_id for r in rows]
    start = 0
    for row, ids in zip(found, library_ids([r.text for r in rows])):
        assert (row.start, row.n_tokens) == (start, len(ids) + 1)
        assert np.frombuffer(row.ids, "<u4").tolist() == [*ids, 2]
        start += row.n_tokens


def check_packing(docs, packed, capacity):
    texts = {}
    for row in docs.collect():
        texts.setdefault(row.doc_id, []).append(row.text)
    sequences, by_doc = {}, {}
    for p in packed.collect():
        assert p.length == len(p.ids) // 4 > 0
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        by_doc.setdefault(p.doc_id, []).append((p.start, p.length, np.frombuffer(p.ids, "<u4").tolist(), p.doc_tokens))
    used = 0
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
        used += at
    for doc_id, copies in texts.items():
        ids = [*library_ids(copies[:1])[0], 1]
        at = sorted(by_doc.pop(doc_id))[::len(copies)]
        assert [i for _, _, part, _ in at for i in part] == ids and at[0][3] == len(ids)
    assert not by_doc
    return len(sequences) * capacity, used


@pytest.mark.parametrize("capacity", [2048, 64, 7])
def test_packing_keeps_every_id_and_wastes_little(docs, capacity):
    room, used = check_packing(docs, pack_documents(docs, default_tokenizer(), capacity), capacity)
    assert room - used < capacity + 0.25 * used


def test_cuts_are_reciprocal_lengths():
    docs, sizes = cut(np.array([1, 2047, 5000, 1025]), 2048)
    assert np.bincount(docs, sizes).tolist() == [1, 2047, 5000, 1025]
    assert all(2048 // (2048 // size) == size for size in sizes) and len(sizes) <= 14


def test_empty_table(spark, docs, scratch):
    none = docs.limit(0)
    write_token_files(none, f"{scratch}/none", default_tokenizer())
    assert read_token_files(spark, f"{scratch}/none").count() == 0
    assert pack_documents(none, default_tokenizer()).count() == 0


def test_queries_over_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    order = sorted(docs)
    crc = lambda ids: zlib.crc32(np.array(ids, "<u4").tobytes())
    expected = dict(zip(order, library_ids([docs[d] for d in order])))
    found = encode_documents(spark, folder).orderBy("start").collect()
    assert [(r.doc_id, r.ids_crc32) for r in found] == [(d, crc([*expected[d], 2])) for d in order]
    packed = packed_documents(spark, folder).collect()
    for p in packed:
        assert p.ids_crc32 == crc([*expected[p.doc_id], 1][p.start:p.start + p.length])
    assert sum(p.length for p in packed) == sum(len(x) + 1 for x in expected.values())
