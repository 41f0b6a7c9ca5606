"""Aligned tokens against a plain walk over both token sequences."""

import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfwise.llm import token_alignment as ta


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return (ta.ByteLevelTokens(f"{folder}/byte_bpe_50k.json"), ta.PieceTokens(f"{folder}/piece_bpe_32k.model"))


@given(st.lists(st.tuples(st.sets(st.integers(1, 30)), st.sets(st.integers(1, 30)), st.integers(1, 31)), max_size=6))
def test_cuts_are_the_shared_ends(texts):
    """Each text is two sets of token ends and its length."""
    a, b, at, base = [], [], [0], 0
    for ends_a, ends_b, size in texts:
        a += sorted(base + e for e in {e for e in ends_a if e < size} | {size})
        b += sorted(base + e for e in {e for e in ends_b if e < size} | {size})
        at.append(len(a))
        base += size
    a, b = np.array(a, np.int64), np.array(b, np.int64)
    expected = np.flatnonzero(np.isin(a, b)).tolist()
    cuts = ta.shared_cuts(a, b, np.array(at)) if len(a) else np.array([])
    assert cuts.tolist() == expected


def plain_alignment(text):
    """Groups and linked pairs of one text, token by token."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    byte_level = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    byte_level.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a = byte_level.encode(" " + text, add_special_tokens=False)
    letters = ta._byte_letters()
    spans_a, spans_b = [], []
    for ids, spans, size in (
            (a.ids, spans_a, lambda i: len([letters[c] for c in byte_level.id_to_token(i)])),
            (pieces.encode(text), spans_b, lambda i: 1 if pieces.is_byte(i) else
             len(pieces.id_to_piece(i).replace("▁", " ").encode()))):
        end = 0
        for i in ids:
            spans.append((i, end, end + size(i)))
            end += size(i)
    groups, links = [], Counter()
    shared = {e for *_, e in spans_a} & {e for *_, e in spans_b}
    start = 0
    for end in sorted(shared):
        groups.append("|".join(",".join(str(i) for i, _, e in spans if start < e <= end)
                               for spans in (spans_a, spans_b)))
        start = end
    for i, s, e in spans_a:
        links.update((i, j) for j, s2, e2 in spans_b if s < e2 and s2 < e)
    return len(spans_a), len(spans_b), ";".join(groups), links


TEXTS = ["The quick brown fox jumps over the lazy dog. The quick fox!", "naïve façade, 12345 €", "日本語のテキスト" * 3,
         "<|endoftext|> and <s> and <0x41> are plain text", "  spaces\t\tand\n\nlines  ", "x" * 300, "The fox"]


def test_alignment_and_weights(spark, tokenizers, invent):
    texts = [*TEXTS, "The fox", " ".join(invent(3000, 1)), None, ""]
    docs = spark.createDataFrame([(i % 3, "kept", t) for i, t in enumerate(texts)], "doc_id int, n_a string, text string")
    aligned = ta.align_tokens(docs.repartition(2), *tokenizers)
    assert aligned.columns.count("n_a") == 1
    rows = {r.text: r for r in ta.weigh_links(aligned).collect()}
    want = {t: plain_alignment(t) if t else (0, 0, "", Counter()) for t in texts}
    n_docs = Counter(pair for t in texts for pair in want[t][3])
    best = Counter()
    for (a, _), n in n_docs.items():
        best[a] = max(best[a], n)
    for text, (n_a, n_b, groups, links) in want.items():
        row = rows[text]
        assert (row.n_a, row.n_b, row.groups) == (n_a, n_b, groups)
        assert row.n_groups == (groups.count(";") + 1 if groups else 0)
        assert row.n_links == links.total()
        assert row.count_sum == sum(n * n_docs[pair] for pair, n in links.items())
        assert row.n_best == sum(n for pair, n in links.items() if n_docs[pair] == best[pair[0]])


def test_changed_texts_have_no_tokens(spark, tokenizers):
    """A model that rewrites a text does not cut the same bytes."""
    class Lowered(ta.PieceTokens):
        def open(self):
            encode, token_bytes = super().open()
            return (lambda texts: encode([t.lower() for t in texts])), token_bytes

    lowered = Lowered.__new__(Lowered)
    lowered.model = tokenizers[1].model
    aligner = ta._Aligner(tokenizers[0], lowered)
    n_a, n_b, n_groups, n_links, groups, links = aligner(["Changed", "same"])
    assert [list(map(int, c)) for c in (n_a, n_groups, n_links)][0][0] == 0
    assert groups[0] == "" and groups[1] and n_b[0] == 0 and links[0].as_py() == []


def test_empty_table(spark, tokenizers):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert ta.weigh_links(ta.align_tokens(docs, *tokenizers)).collect() == []
