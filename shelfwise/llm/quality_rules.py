"""Quality rules learnt as gradient-boosted trees over text statistics.

Two fixed rules reject very short and very repetitive texts.  The rest is
judged by boosted trees that labelled documents train, with monotonic
constraints: more symbols, duplicate lines or repetition never make a text
look better.  The trees are flattened into node arrays, which score whole
batches at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text_statistics import COUNTS, FEATURES, add_statistics
from shelfwise.llm.textual import bounded_sample, stored

# Labelled documents used for training at most.
TRAINING_ROWS = 20_000
# Features that may only lower the quality as they grow.
FALLING = {"symbols_per_word", "dup_line_share", "repeat_share", "top_word_share"}
TREES, DEPTH, RATE, BINS, LEAST_ROWS = 60, 3, 0.2, 64, 20
# Documents below this probability of good quality are rejected.
THRESHOLD = 0.5


@dataclass(frozen=True)
class Forest:
    """Boosted trees as node arrays of shape trees x nodes; node ``i`` of a
    complete tree has the children ``2i + 1`` and ``2i + 2``."""
    start: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray  # trees x leaves

    def probability(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def _best_split(bins, gradient, weight, low, high, sign):
    """The split with the largest gain that keeps every constraint:
    ``(gain, feature, bin, left value, right value)``."""
    best = (1e-6, 0, BINS, None, None)
    total_g, total_w = gradient.sum(), weight.sum()
    for f in range(bins.shape[1]):
        g = np.cumsum(np.bincount(bins[:, f], gradient, BINS))[:-1]
        w = np.cumsum(np.bincount(bins[:, f], weight, BINS))[:-1]
        n = np.cumsum(np.bincount(bins[:, f], minlength=BINS))[:-1]
        left = np.clip(g / (w + 1), low, high)
        right = np.clip((total_g - g) / (total_w - w + 1), low, high)
        gain = g * g / (w + 1) + (total_g - g) ** 2 / (total_w - w + 1) - total_g**2 / (total_w + 1)
        allowed = (n >= LEAST_ROWS) & (len(bins) - n >= LEAST_ROWS) & (sign[f] * (right - left) >= 0)
        gain = np.where(allowed, gain, 0)
        k = int(gain.argmax())
        if gain[k] > best[0]:
            best = (gain[k], f, k, left[k], right[k])
    return best


def fit_forest(x: np.ndarray, y: np.ndarray, sign: np.ndarray) -> Forest:
    """Boost trees with logistic loss; ``sign`` is -1 or 1 for features that
    may only lower or raise the result, else 0."""
    share = np.clip(y.mean() if len(y) else 1.0, 0.001, 0.999)
    start = float(np.log(share / (1 - share)))
    inner, leaves = 2**DEPTH - 1, 2**DEPTH
    shape = (TREES, inner)
    feature, threshold = np.zeros(shape, np.int64), np.full(shape, np.inf)
    value = np.zeros((TREES, leaves))
    if len(np.unique(y)) < 2:
        return Forest(start, feature, threshold, value)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in x.T]
    bins = np.stack([np.searchsorted(e, column, side="left")
                     for e, column in zip(edges, x.T, strict=True)], axis=1)
    score = np.full(len(y), start)
    for t in range(TREES):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        limits = {0: (-np.inf, np.inf)}
        values = {0: gradient.sum() / (weight.sum() + 1)}
        for i in range(inner):
            rows = node == i
            low, high = limits[i]
            _, f, k, left, right = _best_split(bins[rows], gradient[rows], weight[rows], low, high, sign)
            if left is None:
                left = right = values[i]
            else:
                feature[t, i], threshold[t, i] = f, edges[f][k]
            middle = (left + right) / 2
            limits[2 * i + 1] = ((low, middle) if sign[feature[t, i]] > 0 else
                                 (middle, high) if sign[feature[t, i]] < 0 else (low, high))
            limits[2 * i + 2] = ((middle, high) if sign[feature[t, i]] > 0 else
                                 (low, middle) if sign[feature[t, i]] < 0 else (low, high))
            values[2 * i + 1], values[2 * i + 2] = left, right
            node[rows] = 2 * i + 1 + (x[rows, feature[t, i]] > threshold[t, i])
        value[t] = [RATE * values[inner + k] for k in range(leaves)]
        score += value[t][node - inner]
    return Forest(start, feature, threshold, value)


def fit_quality(measured: DataFrame, labels: DataFrame, *, id_col: str = "doc_id",
                label_col: str = "quality") -> Forest:
    """Train on at most about ``TRAINING_ROWS`` documents with a 0/1 label.

    Only their statistics reach the driver.  Repeated ids count once.
    Without labels of both kinds the forest accepts everything.
    """
    labelled = labels.where(F.col(label_col).isin(0, 1)).select(id_col, label_col)
    rows = (measured.join(bounded_sample(labelled, id_col, TRAINING_ROWS), id_col, "left_semi")
            .dropDuplicates([id_col])
            .join(labelled.groupBy(id_col).agg(F.max(label_col).alias("label")), id_col)
            .where("n_words > 0").select("label", "features").toPandas())
    x = np.stack(rows["features"]) if len(rows) else np.zeros((0, len(FEATURES)))
    sign = np.array([-1 if name in FALLING else 0 for name in FEATURES])
    return fit_forest(x, rows["label"].to_numpy(float), sign)


def judge_quality(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Statistics and verdict of every document.

    Returns the id, the counts of ``text_statistics``, ``base_failed`` (fewer
    than 50 words, or more than half of them repeated), ``score`` (probability
    of good quality) and ``kept``.  Null texts and texts without words have
    zero counts and fail.
    """
    measured = stored(add_statistics(docs, text_col=text_col, keep=[id_col]), "statistics")
    forest = fit_quality(measured, labels, id_col=id_col)

    @F.pandas_udf("double")
    def probability(features):
        import pandas as pd
        return pd.Series(forest.probability(np.stack(features)) if len(features) else [], dtype=float)

    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return (measured.withColumn("base_failed", failed).withColumn("score", probability("features"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= THRESHOLD))
            .select(id_col, *COUNTS, "base_failed", "score", "kept"))
