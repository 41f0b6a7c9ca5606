"""Score documents by how well a language model predicts every word from both
sides.

A word's probability is that of its class between its neighbours, times its own
within the class.  A small network over word classes gives the first: the two
words before and the two after a position are embedded, added up and squashed,
and predict the class between.  The most common words have a class of their own;
the others share hashed classes.  Every partition of the corpus trains the same
starting network on all its windows, and the results are averaged by the number
of words.  The second comes from the counts of all words of the corpus, a table
that grows with it: the more frequent words are looked up in memory, the others
by a join.  A document's score is the sum of the log-probabilities of its words,
each masked in turn.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.textual import field, list_array, map_texts, stored, text_slices, word_hashes

COMMON, SHARED, HIDDEN = 95, 32, 16
CLASSES = COMMON + SHARED + 1  # and one for places outside the text
OUTSIDE = CLASSES - 1
OFFSETS = (-2, -1, 1, 2)
BATCH, RATE = 1_024, 1.0
# Words whose probabilities are kept in memory at most.
LISTED = 200_000
SHAPES = ((len(OFFSETS), CLASSES, HIDDEN), (HIDDEN, CLASSES), (CLASSES,))


@dataclass(frozen=True)
class WindowModel:
    """Hashes of the common words (sorted), the network's weights, and how
    probable the other words are within their class."""
    common: np.ndarray
    weights: list[np.ndarray]
    listed: np.ndarray     # more frequent words (sorted), and their log-probabilities
    inside: np.ndarray
    rarer: DataFrame       # word, inside: the same for all others
    unseen: list[float]    # log-probability of a word that the corpus lacks, by class


def _windows(texts: list, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes around each word (offsets x words), its own, and each text's
    first word."""
    return _classes_around(*word_hashes(texts), common)


def _classes_around(hashes: np.ndarray, at: np.ndarray,
                    common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    classes = (COMMON + hashes % np.uint64(SHARED)).astype(np.int64)
    if len(common):
        near = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
        classes = np.where(common[near] == hashes, near, classes)
    # Two empty places between texts keep windows within their text.
    texts_of = np.repeat(np.arange(len(at) - 1), np.diff(at))
    place = np.arange(len(classes)) + 2 * (texts_of + 1)
    spread = np.full(len(classes) + 2 * (len(at) + 1), OUTSIDE)
    spread[place] = classes
    return np.stack([spread[place + o] for o in OFFSETS]), classes, at


def _forward(weights: list[np.ndarray], around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hidden values, and the probability of every class."""
    embed, out, bias = weights
    hidden = np.tanh(sum(embed[k][c] for k, c in enumerate(around)))
    p = hidden @ out
    p += bias
    np.exp(p, out=p)
    p /= p.sum(axis=1, keepdims=True)
    return hidden, p


def _step(weights: list[np.ndarray], around: np.ndarray, word: np.ndarray) -> None:
    """One gradient step on a batch of windows, in place."""
    embed, out, bias = weights
    hidden, error = _forward(weights, around)
    error[np.arange(len(word)), word] -= 1
    error *= RATE / len(word)
    back = (error @ out.T) * (1 - hidden * hidden)
    out -= hidden.T @ error
    bias -= error.sum(axis=0)
    for k, c in enumerate(around):
        # Sum the gradient per class: one product with an indicator matrix.
        order = np.argsort(c, kind="stable")
        first = np.flatnonzero(np.r_[True, np.diff(c[order]) > 0])
        embed[k][c[order[first]]] -= np.add.reduceat(back[order], first, axis=0)


def _start() -> list[np.ndarray]:
    rng = np.random.default_rng(11)
    return [rng.normal(0, 0.3, shape).astype(np.float32) if len(shape) > 1
            else np.zeros(shape, np.float32) for shape in SHAPES]


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n``: how often each word of the corpus occurs, by its hash."""
    def count(batches):
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for a, b in text_slices(texts, 8_000_000):
                words, n = np.unique(word_hashes(texts[a:b])[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)],
                                                 names=["word", "n"])

    counts = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "word long, n long")
    return stored(counts.groupBy("word").agg(F.sum("n").alias("n")), "words")


def _within_classes(counts: DataFrame, common: np.ndarray) -> tuple:
    """The last four fields of ``WindowModel``.

    Each count is raised by one, and each class has one place for unseen words.
    """
    shared = F.col("word").bitwiseAND(F.lit(SHARED - 1))
    others = counts.where(~F.col("word").isin(common.view(np.int64).tolist()))
    places = np.ones(SHARED)
    for r in others.groupBy(shared.alias("class")).agg((F.sum("n") + F.count("n")).alias("n")).collect():
        places[r["class"]] += r.n
    unseen = (-np.log(places)).tolist()
    found = others.withColumn("inside", F.log(F.col("n") + 1) + F.get(F.lit(unseen), shared.cast("int")))
    sizes = others.groupBy("n").count().toPandas().sort_values("n", ascending=False)
    fits = sizes["n"][sizes["count"].cumsum() <= LISTED]
    least = int(fits.min()) if len(fits) else 2**62
    listed = found.where(F.col("n") >= least).select("word", "inside").toPandas()
    words = listed["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    return (words[order], listed["inside"].to_numpy(float)[order],
            found.where(F.col("n") < least).select("word", "inside"), unseen)


def fit_model(docs: DataFrame, *, text_col: str = "text") -> WindowModel:
    """Train on every window of every text; see the module's description.

    The summed weights of one small network and at most ``LISTED`` words reach
    the driver.
    """
    counts = count_words(docs, text_col)
    top = counts.orderBy(F.desc("n"), "word").limit(COMMON).collect()
    common = np.sort(np.array([r.word for r in top], np.int64).view(np.uint64))
    within = _within_classes(counts, common)

    def train(batches):
        weights, seen = _start(), 0
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for a, b in text_slices(texts):
                around, word, _ = _windows(texts[a:b], common)
                for low in range(0, len(word), BATCH):
                    _step(weights, around[:, low:low + BATCH], word[low:low + BATCH])
                seen += len(word)
        if seen:
            flat = np.concatenate([w.ravel() for w in weights]).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(flat))), pa.array(flat * seen), pa.array(np.full(len(flat), seen))],
                names=["place", "weight", "words"])

    trained = (docs.select(F.col(text_col).cast("string").alias("text"))
               .mapInArrow(train, "place long, weight double, words long").groupBy("place")
               .agg((F.sum("weight") / F.sum("words")).alias("weight")).orderBy("place").toPandas())
    if not len(trained):
        return WindowModel(common, _start(), *within)
    flat, weights = trained["weight"].to_numpy(np.float32), []
    for shape in SHAPES:
        size = int(np.prod(shape))
        weights.append(flat[:size].reshape(shape))
        flat = flat[size:]
    return WindowModel(common, weights, *within)


def score_texts(docs: DataFrame, model: WindowModel, *, text_col: str = "text",
                keep: list[str] | None = None) -> DataFrame:
    """Add ``n_words``, ``log_likelihood`` (the sum over all words) and
    ``score`` (its mean; higher is more predictable).

    Null texts and texts without words have no words, a sum of 0 and a null
    score.
    """
    common, weights, listed, inside = model.common, model.weights, model.listed, model.inside

    def score(texts):
        hashes, at = word_hashes(texts)
        around, word, _ = _classes_around(hashes, at, common)
        found = np.zeros(len(word) + 1)
        for low in range(0, len(word), BATCH):
            part = slice(low, min(low + BATCH, len(word)))
            _, p = _forward(weights, around[:, part])
            found[part] = np.log(p[np.arange(p.shape[0]), word[part]])
        rare = word >= COMMON
        if len(listed):
            near = np.minimum(np.searchsorted(listed, hashes), len(listed) - 1)
            known = rare & (listed[near] == hashes)
            found[:-1] += np.where(known, inside[near], 0.0)
            rare &= ~known
        n = np.diff(at)
        total = np.where(n > 0, np.add.reduceat(found, at[:-1]), 0.0)
        return [n, total, list_array([hashes[a:b][rare[a:b]] for a, b in zip(at[:-1], at[1:], strict=True)])]

    new = ("n_words", "log_likelihood", "score")
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    # Stored, so that the row numbers stay the same for both sides of the join.
    scored = stored(map_texts(docs.withColumn("_row_", F.monotonically_increasing_id()), score, [
        field("n_words", "long"), field("_known_", "double"), field("_rarer_", "array<long>")],
        text=text_col, keep=[*kept, "_row_"]), "scored")
    unseen = F.get(F.lit(model.unseen), F.col("word").bitwiseAND(F.lit(SHARED - 1)).cast("int"))
    rarer = (scored.select("_row_", F.explode("_rarer_").alias("word")).groupBy("_row_", "word").count()
             .join(model.rarer, "word", "left").groupBy("_row_")
             .agg(F.sum(F.col("count") * F.coalesce("inside", unseen)).alias("_more_")))
    total = F.col("_known_") + F.coalesce("_more_", F.lit(0.0))
    return scored.join(rarer, "_row_", "left").select(
        *[F.col(f"`{c}`") for c in kept], "n_words", total.alias("log_likelihood"),
        F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("score"))
