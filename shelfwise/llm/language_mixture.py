"""Languages of a document as a mixture, estimated from letter n-grams.

Training counts letter trigrams per language over all labelled texts.  A
document is then explained as a mixture: each word's likelihood under every
language comes from its trigrams, and expectation-maximisation finds the
shares of the languages.  Languages enter in order of their share for as long
as the likelihood gains more than the Bayesian information criterion charges
for another one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.textual import field, map_texts, mix, slices, text_slices

# Trigrams are counted in this many hash buckets per language.
BUCKETS = 1 << 14
# Likelihoods (words x languages) handled at a time.
LIKELIHOODS = 400_000
# Characters whose trigrams are counted at a time.
COUNTED_CHARS = 200_000
ROUNDS = 8
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Language names and log-probabilities of each trigram bucket."""
    languages: list[str]
    log_p: np.ndarray  # languages x buckets


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram bucket of every letter, each word's first letter, and the text
    of each word.  Words are runs of letters, in lower case."""
    lowered = [(t or "").lower() + "\n" for t in texts]
    codes = np.frombuffer(("\n" + "".join(lowered)).encode("utf-32-le", "surrogatepass"), np.uint32)
    is_letter = _letters()[codes]
    edge = np.where(is_letter, codes, 0).astype(np.uint64)
    at = np.flatnonzero(is_letter)
    grams = (edge[at - 1] << np.uint64(42)) | (edge[at] << np.uint64(21)) | edge[at + 1]
    first = np.flatnonzero(~is_letter[at - 1])
    ends = np.cumsum([len(t) for t in lowered])
    return ((mix(grams) % np.uint64(BUCKETS)).astype(np.int32), first,
            np.searchsorted(ends, at[first] - 1, side="right"))


def fit_languages(labelled: DataFrame, *, text_col: str = "text",
                  lang_col: str = "lang") -> LanguageModel:
    """Count trigrams over all rows that have a text and a language.

    ``BUCKETS`` counts of each language reach the driver.  Without labelled rows the model knows no language.
    """
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"),
                           F.col(text_col).cast("string").alias("text")).dropna()
    languages = sorted(r.lang for r in rows.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32))

    def count(batches):
        total = np.zeros((len(languages), BUCKETS), np.int64)
        number = {lang: i for i, lang in enumerate(languages)}
        for batch in batches:
            texts = batch.column(1)
            langs = np.array([number.get(x, -1) for x in batch.column(0).to_pylist()])
            for a, b in slices(pc.fill_null(pc.utf8_length(texts), 0).to_pylist(), COUNTED_CHARS):
                grams, first, doc = _words(texts.slice(a, b - a).to_pylist())
                lang = np.repeat(langs[a:b][doc], np.diff([*first, len(grams)]))
                known = lang >= 0
                total += np.bincount(lang[known] * BUCKETS + grams[known],
                                     minlength=total.size).reshape(total.shape)
        lang, bucket = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(lang.astype(np.int32)), pa.array(bucket.astype(np.int32)),
             pa.array(total[lang, bucket])], names=["lang", "bucket", "n"])

    counts = (rows.mapInArrow(count, "lang int, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    table = np.full((len(languages), BUCKETS), 0.05)
    table[counts["lang"], counts["bucket"]] += counts["n"]
    return LanguageModel(languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def _mixture(likelihood: np.ndarray, allowed: np.ndarray, starts: np.ndarray,
             owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages per text, and the log-likelihood."""
    words = np.diff([*starts, len(owner)])
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        joint = likelihood * share[owner]
        joint /= joint.sum(axis=1, keepdims=True)
        share = np.add.reduceat(joint, starts, axis=0) / words[:, None]
    total = np.add.reduceat(np.log((likelihood * share[owner]).sum(axis=1)), starts)
    return share, total


def mixture_shares(texts: list[str | None], model: LanguageModel) -> np.ndarray:
    """Per text the shares of all languages; zeros where no letter or no
    language is known."""
    shares = np.zeros((len(texts), len(model.languages)))
    grams, first, doc = _words(texts)
    if not len(first) or not model.languages:
        return shares
    scores = np.stack([np.add.reduceat(row[grams], first) for row in model.log_p], axis=1)
    likelihood = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -60)).astype(np.float64)
    present, starts, owner = np.unique(doc, return_index=True, return_inverse=True)
    words = np.diff([*starts, len(doc)])

    full, _ = _mixture(likelihood, np.ones((len(present), len(model.languages))), starts, owner)
    rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1)
    best, best_total = _mixture(likelihood, (rank < 1).astype(float), starts, owner)
    open_ = np.ones(len(present), bool)
    for size in range(2, len(model.languages) + 1):
        rows = np.flatnonzero(open_)
        if not len(rows):
            break
        use = open_[owner]
        counts = words[rows]
        share, total = _mixture(likelihood[use], (rank[rows] < size).astype(float),
                                np.cumsum(counts) - counts, np.repeat(np.arange(len(rows)), counts))
        better = total - best_total[rows] > np.log(counts + 1.0)
        best[rows[better]], best_total[rows[better]] = share[better], total[better]
        open_[rows[~better]] = False
    shares[present] = best
    return shares


def identify_languages(docs: DataFrame, model: LanguageModel, *, text_col: str = "text",
                       keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_shares`` to each document.

    ``lang_pred`` has the largest share (ties: the first by name), ``score``
    is that share from 0 to 1, and ``lang_shares`` maps every chosen language
    to its share.  Null texts and texts without letters get ``und`` and 0.
    """
    def predict(texts):
        # A word has two characters at least, its separator included.
        limit = max(1000, 2 * LIKELIHOODS // max(1, len(model.languages)))
        shares = np.concatenate([mixture_shares(texts[a:b], model) for a, b in text_slices(texts, limit)]
                                or [np.zeros((0, len(model.languages)))])
        if not model.languages:
            return [[UNKNOWN] * len(texts), np.zeros(len(texts)), [[]] * len(texts)]
        top, score = shares.argmax(axis=1), np.clip(shares.max(axis=1), 0, 1)
        names = [model.languages[k] if s > 0 else UNKNOWN for k, s in zip(top, score, strict=True)]
        chosen = [[(model.languages[k], float(row[k])) for k in np.flatnonzero(row > 0.005)]
                  for row in shares]
        return [names, score, chosen]

    return map_texts(docs, predict, [field("lang_pred", "string"), field("score", "double"),
                                     field("lang_shares", "map<string,double>")],
                     text=text_col, keep=keep)
