"""Token ids, decoded texts and token files against the tokenizers library itself."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sievekit.llm import bpe, token_files
from sievekit.session import scratch_path

SCHEMA = "doc_id long, text string, ids string, start long"
#: Made up for the test: scripts, white space of all kinds, contractions and the tokenizer's own special token.
SCRAPS = ["'", "s", "re", " ", "  ", "\n", "\t", " ", "　", "é", "qx", "Z", "7", "$", "<|endoftext|>", "<|", "日", "😀", "ll", "\r\n", "\x1c", "\x85", "à", "́"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.default_tokenizer())


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    texts = [None, "", " ", "word", "word", "long text, isn't it? " * 9000, *("".join(draw.choices(SCRAPS, k=draw.randint(1, 60))) for _ in range(40))]
    return [(k * 3 % 47, t, "clash", 0) for k, t in enumerate(texts)] + [(None, "no key", None, None)]


def test_fragments_give_the_ids_of_the_whole_text(library):
    known, draw = bpe.codec(bpe.default_tokenizer()), random.Random(3)
    for _ in range(3000):
        text = "".join(draw.choices(SCRAPS, k=draw.randint(0, 15)))
        ids = library.encode(text, add_special_tokens=False).ids
        packed = known.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == ids == np.frombuffer(known.encode_fragment(text), "<u4").tolist()
        assert known.decode(packed) == library.decode(ids, skip_special_tokens=False)


def test_words_are_cut_apart_and_remembered(library, monkeypatch):
    known = bpe.ForcedBoundaryCodec(bpe.default_tokenizer())
    text = "the cat and the dog and the cat"
    assert len(known.cuts(text, text.encode())) >= 7
    monkeypatch.setattr(bpe, "MOST_FRAGMENTS", 3)
    for _ in range(3):
        assert np.frombuffer(known.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert 0 < len(known.fragments) <= 3


def test_broken_characters_decode_as_in_the_library(library):
    ids = [160, 254, 72, 199, 100]
    assert bpe.codec(bpe.default_tokenizer()).decode(np.array(ids, "<u4").tobytes()) == library.decode(ids, skip_special_tokens=False)


def test_round_trip_of_a_table(spark, library, rows):
    got = bpe.encode_and_decode(spark.createDataFrame(rows, SCHEMA)).collect()
    want = sorted((d if d is not None else -1, library.encode(t or "", add_special_tokens=False).ids, t or "") for d, t, *_ in rows)
    assert sorted((r.doc_id if r.doc_id is not None else -1, np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in got) == want
    assert bpe.round_trip_digests(spark.createDataFrame([], SCHEMA)).count() == 0


def test_token_files_hold_every_document_in_order(spark, library, rows):
    folder = scratch_path(spark, "token-test")
    token_files.write_token_files(spark.createDataFrame(rows, SCHEMA), folder, length=16)
    got = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    keys = [r.doc_id if r.doc_id is not None else -1 for r in got]
    assert keys == sorted(d if d is not None else -1 for d, *_ in rows)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    want = sorted((d if d is not None else -1, zlib.crc32(np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes())) for d, t, *_ in rows)
    assert sorted((k, zlib.crc32(r.ids)) for k, r in zip(keys, got)) == want


def test_sequences_are_fixed_size_views_with_masks(spark):
    folder = scratch_path(spark, "token-test")
    token_files.write_token_files(spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string"), folder, length=4)
    part = spark.read.parquet(f"{folder}/manifest").first()
    table = token_files._open_for_reading(part.file).read_all()
    assert table.schema.field("input_ids").type == pa.list_(pa.uint16(), 4)
    assert table["input_ids"].to_pylist() == [[64, 275, 269, 2], [2, 0, 0, 0]]
    assert table["attention_mask"].to_pylist() == [[True] * 4, [True, False, False, False]]


def test_empty_table_gives_no_token_files(spark):
    folder = scratch_path(spark, "token-test")
    token_files.write_token_files(spark.createDataFrame([], SCHEMA), folder)
    assert token_files.read_token_files(spark, folder).collect() == []
