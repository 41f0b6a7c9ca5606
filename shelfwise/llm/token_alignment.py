"""How the tokens of two tokenizers correspond, text by text and over a corpus.

Both tokenizers cut the same bytes.  Where a token of each ends at one byte,
the text can be divided: from the middle of an interval outwards, a token's end
is looked up among the other tokenizer's ends by bisection; at the first shared
one the interval is split, and both halves are treated alike.  Intervals without
a shared end inside are the smallest groups of tokens that cover the same bytes.
All open intervals of a batch of texts take each step together.

Tokens whose bytes overlap are linked.  Spark counts in how many documents each
pair of token ids is linked, which tells regular correspondences from chance.
"""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.textual import field, if_small, map_texts, stored

LINKS = "array<struct<a:int,b:int,times:int>>"
# Splits a text into pieces that are encoded on their own.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letters that stand for single bytes in byte-level vocabularies:
    visible Latin-1 characters for themselves, the rest from U+0100 on."""
    visible = {b for b in range(256) if 33 <= b < 127 or 161 <= b and b != 173}
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevelTokens:
    """Encoder for a byte-level BPE vocabulary in the JSON format of the
    ``tokenizers`` library, whose ids must follow the order of its merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.definition = json.load(file)
        letters = _byte_letters()
        special = {t["content"] for t in self.definition.get("added_tokens", [])}
        vocabulary = self.definition["model"]["vocab"]
        self.ranks = {bytes(map(letters.__getitem__, token)): rank
                      for token, rank in vocabulary.items() if token not in special}
        merges = [m if isinstance(m, str) else " ".join(m) for m in self.definition["model"]["merges"]]
        merged = [vocabulary[m.replace(" ", "")] for m in merges]
        if merged != sorted(merged):
            raise ValueError(f"{path}: token ids do not follow the order of merges")
        del self.definition

    def open(self) -> tuple:
        import tiktoken
        encoding = tiktoken.Encoding("aligned", pat_str=PATTERN, mergeable_ranks=self.ranks,
                                     special_tokens={})
        token_bytes = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            token_bytes[rank] = token
        return (lambda texts: [encoding.encode_ordinary(" " + t) for t in texts]), token_bytes


class PieceTokens:
    """Encoder for a ``sentencepiece`` model, which puts a space in front of
    each text itself."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.model = file.read()

    def open(self) -> tuple:
        import sentencepiece
        pieces = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        token_bytes = [bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i)
                       else pieces.id_to_piece(i).replace("▁", " ").encode()
                       for i in range(pieces.get_piece_size())]
        return (lambda texts: pieces.encode(texts, num_threads=1)), token_bytes


def shared_cuts(a_ends: np.ndarray, b_ends: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The numbers of the ``a`` tokens that end where a ``b`` token ends.

    ``a_ends`` and ``b_ends`` are ascending byte offsets, and ``at`` the first
    token of each text and the number of all; every text ends for both.
    """
    filled = np.diff(at) > 0
    first, last = at[:-1][filled], at[1:][filled] - 1
    cuts, step = [last], np.zeros(len(first), np.int64)
    while True:
        # An interval has ``last - first`` inner ends; ``step`` of them failed.
        open_ = last - first > step
        first, last, step = first[open_], last[open_], step[open_]
        if not len(first):
            return np.sort(np.concatenate(cuts))
        probe = (first + last - 1) // 2 + np.where(step % 2 == 1, (step + 1) // 2, -(step // 2))
        end = a_ends[probe]
        found = b_ends[np.searchsorted(b_ends, end)] == end
        cut = probe[found]
        cuts.append(cut)
        step = np.concatenate([step[~found] + 1, np.zeros(2 * len(cut), np.int64)])
        first, last = (np.concatenate([first[~found], first[found], cut + 1]),
                       np.concatenate([last[~found], cut, last[found]]))


def _overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of an ``a`` and a ``b`` token that share a byte."""
    starts = np.concatenate([[0], a_ends[:-1]])
    low = np.searchsorted(b_ends, starts, "right")
    n = np.searchsorted(b_ends, a_ends, "left") - low + 1
    skipped = np.concatenate([[0], np.cumsum(n)[:-1]]) if len(n) else n
    return np.repeat(np.arange(len(n)), n), np.arange(n.sum()) + np.repeat(low - skipped, n)


class _Aligner:
    """Aligns batches of texts inside a task."""

    def __init__(self, a, b):
        (self.encode_a, self.bytes_a), (self.encode_b, self.bytes_b) = a.open(), b.open()
        self.sizes_a = np.array([len(t) for t in self.bytes_a])
        self.sizes_b = np.array([len(t) for t in self.bytes_b])
        # Each id as text with the sign that follows it inside and after a group.
        self.signs = [f"{i}{sign}" for tokens, signs in ((self.bytes_a, ",|"), (self.bytes_b, ",;"))
                      for sign in signs for i in range(len(tokens))]

    def __call__(self, texts: list[str | None]) -> list:
        filled = [t or "" for t in texts]
        ids_a, ids_b = self.encode_a(filled), self.encode_b(filled)
        for i, text in enumerate(filled):
            whole = b" " + text.encode("utf-8", "surrogatepass")
            if not (text and b"".join(map(self.bytes_a.__getitem__, ids_a[i])) == whole
                    and b"".join(map(self.bytes_b.__getitem__, ids_b[i])) == whole):
                ids_a[i] = ids_b[i] = []
        at_a, at_b = (np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int64)
                      for ids in (ids_a, ids_b))
        a = np.fromiter(chain.from_iterable(ids_a), np.int64, at_a[-1])
        b = np.fromiter(chain.from_iterable(ids_b), np.int64, at_b[-1])
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        cuts = shared_cuts(ends_a, ends_b, at_a) if len(a) else np.zeros(0, np.int64)
        cuts_b = np.searchsorted(ends_b, ends_a[cuts])
        n_groups = np.diff(np.searchsorted(cuts, at_a))
        groups = self._written(a, b, cuts, cuts_b, at_a + at_b)
        n_links, links = self._links(a, b, ends_a, ends_b, at_a)
        return [np.diff(at_a), np.diff(at_b), n_groups, n_links, groups, links]

    def _written(self, a, b, cuts, cuts_b, at) -> list[str]:
        last_a, last_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        last_a[cuts], last_b[cuts_b] = True, True
        # The tokens of both in one row: a group's a tokens, then its b tokens.
        size_a, size_b = np.diff(cuts, prepend=-1), np.diff(cuts_b, prepend=-1)
        place_a = np.arange(len(a)) + np.repeat(np.cumsum(size_b) - size_b, size_a)
        place_b = np.arange(len(b)) + np.repeat(np.cumsum(size_a), size_b)
        signs = np.empty(len(a) + len(b), np.int64)
        n_a, n_b = len(self.bytes_a), len(self.bytes_b)
        signs[place_a] = a + n_a * last_a
        signs[place_b] = b + 2 * n_a + n_b * last_b
        return ["".join(map(self.signs.__getitem__, signs[x:y].tolist()))[:-1]
                for x, y in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]

    def _links(self, a, b, ends_a, ends_b, at_a) -> tuple[np.ndarray, pa.Array]:
        left, right = _overlaps(ends_a, ends_b)
        text = np.searchsorted(at_a, left, "right") - 1
        n_texts, n_b = len(at_a) - 1, len(self.bytes_b)
        pairs, times = np.unique((text * len(self.bytes_a) + a[left]) * n_b + b[right],
                                 return_counts=True)
        owner, pair = np.divmod(pairs, len(self.bytes_a) * n_b)
        offsets = np.searchsorted(owner, np.arange(n_texts + 1)).astype(np.int32)
        rows = pa.StructArray.from_arrays(
            [pa.array(v.astype(np.int32)) for v in (pair // n_b, pair % n_b, times)], ["a", "b", "times"])
        return np.bincount(text, minlength=n_texts), pa.ListArray.from_arrays(pa.array(offsets), rows)


def align_tokens(docs: DataFrame, a: ByteLevelTokens, b: PieceTokens, *, text_col: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """Align the tokens of each whole text, which both tokenizers see with a
    space in front of it.

    Adds ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``groups``, written as
    ``a1,a2|b1;a3|b2,b3``; and ``links``, each distinct pair of ids whose bytes
    overlap with the times it does.  A text that is null, empty or changed by a
    tokenizer (its tokens' bytes are not the text's) has no tokens.
    """
    made = []

    def align(texts):
        if not made:
            made.append(_Aligner(a, b))
        return made[0](texts)

    numbers = [field(name, "bigint") for name in ("n_a", "n_b", "n_groups", "n_links")]
    return map_texts(docs, align, [*numbers, field("groups", "string"), field("links", LINKS)],
                     text=text_col, keep=keep)


def weigh_links(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by how regular they are over all rows.

    ``count_sum`` adds, over a row's links, the number of rows that have the
    same pair linked; ``n_best`` counts the links whose pair is the commonest
    one of its ``a`` token (ties included).  Rows without links get 0.
    """
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    links = rows.select("_row", F.inline("links"))
    counts = stored(links.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_docs")), "link_counts")
    # Bounded by the vocabulary of the first tokenizer.
    highest = F.broadcast(counts.groupBy("a").agg(F.max("n_docs").alias("highest")))
    # Pairs of a single document need no entry.
    common = if_small(counts.where("n_docs > 1"))
    n_docs = F.coalesce("n_docs", F.lit(1))
    weights = (links.join(common, ["a", "b"], "left").join(highest, "a")
               .groupBy("_row").agg(F.sum(F.when(n_docs == F.col("highest"), F.col("times")).otherwise(0))
                                    .alias("n_best"),
                                    F.sum(F.col("times") * n_docs).alias("count_sum")))
    return (rows.drop("links").join(weights, "_row", "left").drop("_row")
            .fillna(0, ["n_best", "count_sum"]))
