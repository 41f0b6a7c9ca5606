"""Byte-level BPE encoding and decoding as a tree reduction.

A text is encoded in halves, and the halves are joined by encoding a window around
the cut anew.  The window grows until both its ends lie between a character and
following white space: no token crosses such a place, whatever is on its other side,
so all tokens outside the window stay.  In long runs without white space the window
would be the run itself.  Such a run is first split by the tokenizer's pattern, and a
long piece is again encoded in halves of bytes.  There, a window of tokens grows until
both its ends are stable: a sequence of tokens is the encoding of its bytes exactly if
every two neighbours are, so once the window's outer neighbours hold, all tokens
outside it do.  Decoding joins the tokens' bytes up the same kind of
tree.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shelfwise.llm.textual import field, list_array, map_texts

# Splits a text into pieces that are encoded on their own.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longest leaf of the tree: characters of a text, bytes of a piece.
LEAF_CHARS, LEAF_BYTES = 1000, 400


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks from a file of base64 tokens and their numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    """Encoder and decoder for one set of token ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        import regex
        import tiktoken
        self.leaf = tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks,
                                      special_tokens={})
        # The same pattern for Python, whose own \s has a few more characters.
        self.pattern = regex.compile(pattern.replace(r"\s", r"\p{White_Space}")
                                     .replace(r"\S", r"\P{White_Space}"))
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.sizes = np.zeros(max(self.bytes_of, default=0) + 1, np.int64)
        self.sizes[list(self.bytes_of)] = [len(token) for token in self.bytes_of.values()]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        if len(text) <= LEAF_CHARS:
            return self.leaf.encode_to_numpy(text, disallowed_special=())
        middle = len(text) // 2
        a, b = _window(text, middle)
        if b - a > LEAF_CHARS:
            return self._encode_run(text)
        left, right = self.encode(text[:middle]), self.encode(text[middle:])
        # Tokens of the halves that the window covers make way for its own.
        before, after = len(text[a:middle].encode()), len(text[middle:b].encode())
        n_left = int(np.searchsorted(np.cumsum(self.sizes[left[::-1][:before]]), before, "left")) + 1 if before else 0
        n_right = int(np.searchsorted(np.cumsum(self.sizes[right[:after]]), after, "left")) + 1 if after else 0
        window = self.leaf.encode_to_numpy(text[a:b], disallowed_special=())
        return np.concatenate([left[:len(left) - n_left], window, right[n_right:]])

    def _encode_run(self, text: str) -> np.ndarray:
        """Tokens of a text with a long run without white space in its middle."""
        cut = _safe_cut(text)
        if cut:
            return np.concatenate([self.encode(text[:cut]), self.encode(text[cut:])])
        pieces = self.pattern.findall(text)
        return np.array([i for p in pieces for i in self.encode_piece(p.encode())], np.uint32)

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece, which the pattern does not split."""
        if len(piece) <= LEAF_BYTES:
            return self._merged(piece)
        half = len(piece) // 2
        return self._join(self.encode_piece(piece[:half]), self.encode_piece(piece[half:]))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of a sequence of tokens."""
        if len(ids) > LEAF_CHARS:
            half = len(ids) // 2
            return self.decode(ids[:half]) + self.decode(ids[half:])
        return b"".join([self.bytes_of[i] for i in ids])

    def _merged(self, piece: bytes) -> list[int]:
        return self.leaf._encode_single_piece(piece)

    def _stable(self, a: int, b: int) -> bool:
        """Whether two tokens stay as they are when neighbours."""
        return self._merged(self.bytes_of[a] + self.bytes_of[b]) == [a, b]

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        width = 2
        while True:
            a, b = max(len(left) - width, 0), min(width, len(right))
            window = self._merged(self.decode(left[a:] + right[:b]))
            if ((a == 0 or self._stable(left[a - 1], window[0]))
                    and (b == len(right) or self._stable(window[-1], right[b]))):
                return left[:a] + window + right[b:]
            width *= 2


def _is_safe(text: str, at: int) -> bool:
    """Whether no token can cross a place: white space follows a character there."""
    return at in (0, len(text)) or (text[at] in " \n" and not text[at - 1].isspace())


def _window(text: str, middle: int) -> tuple[int, int]:
    """The nearest safe places on both sides of the middle, looked for up to a
    leaf's length away."""
    a, b = middle, middle
    while a > 0 and not _is_safe(text, a) and middle - a <= LEAF_CHARS:
        a -= 1
    while b < len(text) and not _is_safe(text, b) and b - middle <= LEAF_CHARS:
        b += 1
    return a, b


def _safe_cut(text: str) -> int:
    """The position nearest to the middle where a space or line feed follows
    a character that is no white space; 0 if there is none."""
    middle = len(text) // 2
    for step in range(middle + 1):
        for at in (middle - step, middle + step):
            if 0 < at < len(text) and text[at] in " \n" and not text[at - 1].isspace():
                return at
    return 0


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], *, text_col: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """Add ``token_ids``: the token ids of each whole text, without special
    tokens.  A null text counts as empty and has no tokens."""
    made = []

    def encode(texts):
        if not made:
            made.append(ByteBpe(ranks))
        return [list_array([made[0].encode(t or "") for t in texts], np.int32)]

    return map_texts(docs, encode, [field("token_ids", "array<int>")], text=text_col, keep=keep)


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int], *,
                  ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded``: the bytes that the tokens stand for (null ids: none)."""
    rest = encoded.drop("decoded")
    schema = T.StructType([*rest.schema.fields, field("decoded", "binary")])
    at = rest.columns.index(ids_col)

    def decode(batches):
        bpe = ByteBpe(ranks)
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                texts = [bpe.decode(ids or []) for ids in part.column(at).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())],
                                                 names=schema.names)

    return rest.mapInArrow(decode, schema)
