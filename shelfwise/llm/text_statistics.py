"""Surface statistics of whole texts, for the quality operators."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame

from shelfwise.llm.textual import field, map_texts

SYMBOLS = "#*$%&|<>"

# Counts of one text, in the order of ``count_text``.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Shares and averages derived from a text, in the order of ``describe``.
FEATURES = ["log_words", "mean_word_chars", "symbols_per_word", "dup_line_share",
            "repeat_share", "distinct_share", "top_word_share", "upper_share", "digit_share",
            "mark_share", "line_words"]

_CLASS = np.zeros(256, np.uint8)
_CLASS[65:91] = 1
_CLASS[48:58] = 2
_CLASS[[c for c in range(33, 127) if not chr(c).isalnum()]] = 3


def count_text(text: str | None) -> tuple[list[int], list[float]]:
    """The counts and features of one text; zeros without words.

    Words are runs of characters other than ASCII white space.
    ``n_dup_lines`` counts lines with a word that equal an earlier line.
    ``n_repeat_words`` counts words inside any three-word window that occurs
    at least twice in the text.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    n = len(words)
    if not n:
        return [0] * len(COUNTS), [0.0] * len(FEATURES)
    codes = np.frombuffer(raw, np.uint8)
    spaces = len(raw) - sum(map(len, words))
    chars = len(raw) - int(np.count_nonzero((codes & 0xC0) == 0x80)) - spaces
    symbols = sum(map(raw.count, map(str.encode, SYMBOLS)))

    lines = [line for line in raw.split(b"\n") if line.strip()]
    duplicates = len(lines) - len(set(lines))

    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times = Counter(windows)
        inside = np.zeros(n, bool)
        hit = np.fromiter((times[w] > 1 for w in windows), bool, n - 2)
        for k in range(3):
            inside[k:n - 2 + k] |= hit
        repeated = int(inside.sum())

    kinds = np.bincount(_CLASS[codes], minlength=4)
    tally = Counter(words)
    features = [float(np.log1p(n)), chars / n, symbols / n, duplicates / len(lines), repeated / n,
                len(tally) / n, max(tally.values()) / n, kinds[1] / chars, kinds[2] / chars,
                kinds[3] / chars, n / len(lines)]
    return [n, chars, symbols, duplicates, repeated], [float(f) for f in features]


def add_statistics(docs: DataFrame, *, text_col: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """Add the counts (long) and ``features`` (array of double) to each row."""
    def measure(texts):
        found = [count_text(t) for t in texts]
        columns = list(zip(*(counts for counts, _ in found))) or [[]] * len(COUNTS)
        return [*columns, [features for _, features in found]]

    return map_texts(docs, measure, [*(field(c, "long") for c in COUNTS),
                                     field("features", "array<double>")], text=text_col, keep=keep)
