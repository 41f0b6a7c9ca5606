"""Encoding by tree reduction against the tokenizer library itself."""

import os
import random

import pytest

from shelfwise.llm import byte_bpe
from shelfwise.llm.jobs import token_ranks

RUNS = ["a" * 30_000, "ab" * 20_000, "é" * 25_000, "中文字" * 9_000, "don't" * 6_000, "1234567" * 4_000,
        "!?" * 15_000, "\u2003" * 21_000, "a\x1cb" * 9_000, "'l" * 15_000]


@pytest.fixture(scope="module")
def ranks():
    return token_ranks(os.environ["TOKENIZER_DIR"])


def invented(seed, n, letters):
    rng = random.Random(seed)
    return "".join(rng.choices(letters, k=n))


def test_long_texts_equal_the_library(ranks):
    bpe = byte_bpe.ByteBpe(ranks)
    texts = RUNS + [invented(i, 45_000, letters) for i, letters in enumerate((
        "etaoinshr", "etaoinshr ", "ab\n  \t'sl1.", "äßtion", "aaaab"))]
    for text in texts:
        ids = bpe.encode(text)
        assert ids.tolist() == bpe.leaf.encode_ordinary(text)
        assert bpe.decode(ids.tolist()) == text.encode()


def test_ordinary_texts_join_at_any_cut(ranks, monkeypatch):
    monkeypatch.setattr(byte_bpe, "LEAF_CHARS", 20)
    bpe = byte_bpe.ByteBpe(ranks)
    for seed in range(200):
        text = invented(seed, 150 + seed, ["etaoinshr     ", "ab\n  \t'sl1.é ", "wordsand,.  ", "the 12 \u2003\x1c"][seed % 4])
        assert bpe.encode(text).tolist() == bpe.leaf.encode_ordinary(text)


def test_pieces_join_at_any_cut(ranks, monkeypatch):
    monkeypatch.setattr(byte_bpe, "LEAF_BYTES", 3)
    bpe = byte_bpe.ByteBpe(ranks)
    for seed in range(150):
        piece = invented(seed, 60, "etaoinshrdlu" if seed % 2 else "internationalö").encode()
        assert bpe.encode_piece(piece) == bpe.leaf._encode_single_piece(piece)


def test_round_trip_of_a_table(spark, ranks):
    texts = [None, "", " ", "The <|endoftext|> 'tis\r\n\n  end  ", "ü𝄞\x00", *RUNS[:2]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, token_ids string")
    rows = byte_bpe.decode_tokens(byte_bpe.encode_texts(docs, ranks), ranks).collect()
    assert {r.doc_id: bytes(r.decoded) for r in rows} == {
        i: (t or "").encode() for i, t in enumerate(texts)}
    assert byte_bpe.encode_texts(docs.limit(0), ranks).count() == 0
