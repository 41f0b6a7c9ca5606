"""Quality without labels: heuristic labellers, weighed by their agreement.

Each labeller votes good, bad or nothing on a text's statistics.
Expectation-maximisation over the counts of all vote patterns estimates how
reliable every labeller is and how likely each pattern means a good text.
Those likelihoods are the training labels of a linear scorer over hashed
byte trigrams, which then judges every text.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text_statistics import FEATURES, add_statistics
from shelfwise.llm.textual import bounded_sample, field, map_texts, stored

# Feature, the vote below the first limit, both limits, and the vote from the
# second limit on; between them a labeller does not vote.
LABELLERS = (("symbols_per_word", "good", 0.03, 0.15, "bad"), ("repeat_share", "good", 0.1, 0.5, "bad"),
             ("distinct_share", "bad", 0.2, 0.35, "good"), ("top_word_share", "good", 0.25, 0.5, "bad"),
             ("upper_share", "good", 0.1, 0.5, "bad"), ("mark_share", "good", 0.06, 0.12, "bad"))
# Texts that train the linear scorer at most, and its hashed features.
TRAINING_ROWS, BUCKET_BITS = 4_000, 11
BUCKETS = 1 << BUCKET_BITS
ROUNDS = 100


def votes() -> Column:
    """One digit per labeller: 0 none, 1 bad, 2 good."""
    mark = {"bad": "1", "good": "2"}
    digits = []
    for name, below, low, high, above in LABELLERS:
        value = F.get("features", FEATURES.index(name))
        digits.append(F.when(value < low, mark[below]).when(value >= high, mark[above]).otherwise("0"))
    return F.concat(*digits)


def weigh_labellers(patterns: list[str], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per pattern the probability of a good text; per labeller and class (bad,
    good) how often it votes none, bad and good."""
    votes_ = np.array([list(p) for p in patterns], int).reshape(len(patterns), len(LABELLERS))
    bad, good = (votes_ == 1).sum(axis=1), (votes_ == 2).sum(axis=1)
    posterior = (good + 1) / (good + 2 * bad + 2)  # a bad mark weighs more at first
    table = np.zeros((len(LABELLERS), 2, 3))
    for _ in range(ROUNDS):
        for k in range(len(LABELLERS)):
            for c, share in enumerate((1 - posterior, posterior)):
                seen = np.bincount(votes_[:, k], counts * share, minlength=3) + 1
                table[k, c] = seen / seen.sum()
        prior = ((counts * posterior).sum() + 1) / (counts.sum() + 2)
        odds = np.log(prior / (1 - prior)) + sum(
            np.log(table[k, 1, votes_[:, k]] / table[k, 0, votes_[:, k]]) for k in range(len(LABELLERS)))
        posterior = 1 / (1 + np.exp(-odds))
    return posterior, table


def trigram_shares(texts: list) -> np.ndarray:
    """Per text the square roots of its shares of hashed byte trigrams."""
    shares = np.zeros((len(texts), BUCKETS), np.float32)
    for row, text in zip(shares, texts, strict=True):
        data = np.frombuffer(b"  " + (text or "").encode("utf-8", "surrogatepass"), np.uint8)
        data = data.astype(np.uint32)
        grams = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
        if len(grams):
            hashed = (grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)
            row[:] = np.sqrt(np.bincount(hashed, minlength=BUCKETS) / len(grams))
    return shares


def fit_scorer(x: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression on ``trigram_shares``, by gradient descent with
    momentum; targets are probabilities."""
    if not len(target):
        return np.zeros(BUCKETS), 0.0
    weight, bias = np.zeros(BUCKETS, np.float32), 0.0
    speed, speed_bias = np.zeros_like(weight), 0.0
    for _ in range(400):
        error = 1 / (1 + np.exp(-(x @ weight + bias))) - target
        speed = 0.9 * speed - 4.0 * (x.T @ error / len(x) + 1e-5 * weight)
        speed_bias = 0.9 * speed_bias - 4.0 * error.mean()
        weight, bias = weight + speed, bias + speed_bias
    return weight, float(bias)


def fit_weak_labels(docs: DataFrame, *, id_col: str = "doc_id",
                    text_col: str = "text") -> tuple[np.ndarray, float]:
    """Weigh the labellers over all documents and train the linear scorer on
    about ``TRAINING_ROWS`` of them; returns its weights and bias."""
    voted = stored(add_statistics(docs, text_col=text_col, keep=[id_col]).where("n_words > 0")
                   .select(F.col(id_col).alias("id"), votes().alias("votes")), "votes")
    patterns = voted.groupBy("votes").count().orderBy("votes").toPandas()
    posterior, _ = weigh_labellers(list(patterns["votes"]), patterns["count"].to_numpy(float))
    target = dict(zip(patterns["votes"], posterior, strict=True))

    # A bounded number of rows, so it may be broadcast.
    chosen = F.broadcast(voted.join(bounded_sample(voted, "id", TRAINING_ROWS), "id", "left_semi")
                         .dropDuplicates(["id"]))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id")
    rows = (map_texts(texts, lambda batch: [list(trigram_shares(batch))],
                      [field("shares", "array<float>")], keep=["id", "votes"])
            .dropDuplicates(["id"]).toPandas().sort_values("id"))
    shares = np.stack(rows["shares"]) if len(rows) else np.zeros((0, BUCKETS), np.float32)
    return fit_scorer(shares, np.array([target[v] for v in rows["votes"]]))


def score_quality(docs: DataFrame, scorer: tuple[np.ndarray, float], *, text_col: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1) and ``kept`` (a score of at least 0.5).

    Null texts and texts without words are rejected with a score of 0.
    """
    weight, bias = scorer

    def score(texts):
        odds = trigram_shares(texts) @ weight + bias
        worded = np.array([bool(t and t.strip()) for t in texts], bool)
        scores = np.where(worded, 1 / (1 + np.exp(-odds.astype(float))), 0.0)
        return [scores, scores >= 0.5]

    return map_texts(docs, score, [field("score", "double"), field("kept", "boolean")],
                     text=text_col, keep=keep)
