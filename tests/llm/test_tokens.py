"""Encoding against a public tokenizer library, round trips and packing."""

from __future__ import annotations

import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from staffline.llm.bpe import encoder, encode_texts
from staffline.llm.packing import Packer, pack_texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["a", "'s", "'ll", "'re", "'d", " ", "  ", "\n", "\t", "1", "²", "é", "ß", ".", "'", "日本", "👍🏽", "\x1c", "s", "　", "\r\n", "\x85", "\U000113A7"]


@pytest.fixture(scope="module")
def both(vocabularies):
    own = encoder(os.path.join(vocabularies, "byte_bpe_multi_50k.tiktoken"))
    return own, tiktoken.Encoding("same", pat_str=PATTERN, mergeable_ranks=own.ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.one_of(st.lists(st.sampled_from(PARTS)).map("".join), st.text()), max_size=5))
def test_ids_equal_the_library_and_decode_to_the_text(both, texts):
    own, library = both
    texts = [t.encode("utf-8", "ignore").decode() for t in texts]
    for text, ids in zip(texts, own.encode_batch(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_very_long_pieces(both):
    own, library = both
    for text in ("a" * 5000, " " * 5000 + "x", "ab" * 3000):
        assert np.frombuffer(next(own.encode_batch([text])), "<u4").tolist() == library.encode_ordinary(text)


def test_null_and_empty_texts(spark, vocabularies):
    df = spark.createDataFrame([(1, None, 5), (2, "", 6), (None, "a b", 7)], "doc_id long, text string, ids int")
    rows = encode_texts(df, os.path.join(vocabularies, "byte_bpe_50k.json")).collect()
    assert sorted(bytes(r["decoded"]) for r in rows) == [b"", b"", b"a b"]
    assert encode_texts(df.limit(0), os.path.join(vocabularies, "byte_bpe_50k.json")).count() == 0


@settings(max_examples=100, deadline=None)
@given(examples=st.lists(st.tuples(st.integers(0, 60), st.integers(0, 40)), max_size=40),
       limits=st.tuples(st.integers(1, 20), st.integers(1, 5), st.integers(1, 20)))
def test_every_token_is_placed_once_within_all_limits(examples, limits):
    packer, pieces = Packer(limits, waiting_at_most=7), []
    for i, (size, prompt) in enumerate(examples):
        pieces += packer.add(i, size, min(size, prompt))
    pieces += packer.finish()
    for i, (size, _) in enumerate(examples):
        assert sorted(t for e, start, n, *_ in pieces if e == i for t in range(start, start + n)) == list(range(size))
    for sequence in {p[3] for p in pieces}:
        own = sorted((p for p in pieces if p[3] == sequence), key=lambda p: p[4])
        assert [p[4] for p in own] == [sum(q[2] for q in own[:k]) for k in range(len(own))]
        loss = sum(max(0, p[1] + p[2] - max(p[1], min(examples[p[0]]))) for p in own)
        assert sum(p[2] for p in own) <= limits[0] and len(own) <= limits[1] and loss <= limits[2]


def test_packed_pieces_hold_all_ids(spark, vocabularies):
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    texts = {1: "one two three " * 700, 2: None, 3: "short", 4: ""}
    df = spark.createDataFrame([(k, t, 0) for k, t in texts.items()], "doc_id long, text string, offset int")
    rows = pack_texts(df, path, end_id=1, tokens=64).collect()
    for key, text in texts.items():
        ids = b"".join(bytes(r["ids"]) for r in sorted(rows, key=lambda r: r["start"]) if r["doc_id"] == key)
        assert ids == next(encoder(path).encode_batch([text or ""])) + b"\1\0\0\0"
