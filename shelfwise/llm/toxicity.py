"""Toxicity of a document from its nearest labelled examples.

The examples are indexed by TF-IDF over all their words; a word counts more the
more its share of toxic examples differs from what chance allows.  A query is
compared with every example, so its neighbours are exact: the most frequent
words of many queries at once by a matrix product, the others by an inverted
index.  The neighbours vote by similarity, and the vote is calibrated on the
examples themselves, each left out in turn.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.textual import bounded_sample, field, list_array, map_texts, word_hashes

# Labelled documents in the index at most.
EXAMPLES = 12_000
NEIGHBOURS = 15
# Weight of a word that is as frequent in toxic examples as in others, where
# each standard deviation from chance adds 1.
PLAIN = 0.1
# The most frequent words, compared by a matrix product, and queries at a time.
DENSE, QUERIES = 512, 64
# Words count by their first bytes, so that endings do not matter.
STEM = 8


@dataclass(frozen=True)
class ExampleIndex:
    """Labelled examples by their words."""
    words: np.ndarray        # sorted hashes
    idf: np.ndarray          # with each word's weight for toxicity
    start: np.ndarray        # words x 2: where a word's postings begin and end
    example: np.ndarray      # postings: example and its weight
    weight: np.ndarray
    row: np.ndarray          # row of each word in dense, -1 for rarer words
    dense: np.ndarray        # most frequent words x examples: weights
    ids: np.ndarray
    labels: np.ndarray
    no_match: float          # share of toxic examples
    votes: np.ndarray        # calibration: raw vote to share of toxic examples
    shares: np.ndarray
    id_type: str = "bigint"

    def search(self, queries: list[tuple[np.ndarray, np.ndarray]],
               skip: int | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
        """The nearest examples of each query and their cosines, by descending
        cosine.  With ``skip``, the queries are the examples from that one on,
        and none finds itself."""
        found = []
        for low in range(0, len(queries), QUERIES):
            part = queries[low:low + QUERIES]
            asked = np.zeros((len(part), len(self.dense)), np.float32)
            for i, (word, weight) in enumerate(part):
                row = self.row[word]
                asked[i, row[row >= 0]] = weight[row >= 0]
            for i, cosine in enumerate(asked @ self.dense):
                word, weight = (x[self.row[part[i][0]] < 0] for x in part[i])
                cosine = cosine + self._rarer(word, weight)
                if skip is not None:
                    cosine[skip + low + i] = 0
                hit = np.flatnonzero(cosine > 0)
                if len(hit) > NEIGHBOURS:
                    hit = np.flatnonzero(cosine >= max(np.partition(cosine, -NEIGHBOURS)[-NEIGHBOURS], 1e-12))
                order = np.lexsort((hit, -cosine[hit]))[:NEIGHBOURS]
                found.append((hit[order], cosine[hit[order]]))
        return found

    def _rarer(self, word: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """What words outside ``dense`` add to every example's cosine."""
        start, size = self.start[word, 0], self.start[word, 1] - self.start[word, 0]
        at = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
        return np.bincount(self.example[at], self.weight[at] * np.repeat(weight, size), len(self.ids))

    def nearest(self, word: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples of one query."""
        return self.search([(word, weight)])[0]

    def vote(self, found: np.ndarray, cosine: np.ndarray) -> float:
        return float((cosine * self.labels[found]).sum() / cosine.sum()) if len(found) else -1.0

    def query(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Known words of a text and their normalised weights."""
        if not len(self.words) or not len(hashes):
            return np.zeros(0, np.int64), np.zeros(0)
        hashes, times = np.unique(hashes, return_counts=True)
        word = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[word] == hashes
        word, times = word[known], times[known]
        weight = (1 + np.log(times)) * self.idf[word]
        return word, weight / max(np.sqrt((weight**2).sum()), 1e-12)


def build_index(ids: np.ndarray, labels: np.ndarray, size: np.ndarray, hashes: np.ndarray,
                times: np.ndarray) -> ExampleIndex:
    """Index examples by their distinct words.

    ``size`` has each example's number of distinct words; ``hashes`` and
    ``times`` hold the words of one example after the other.
    """
    n, base = len(ids), float(labels.mean()) if len(ids) else 0.0
    words, word = np.unique(hashes, return_inverse=True)
    owner = np.repeat(np.arange(n), size)
    seen = np.bincount(word, minlength=len(words))
    toxic = np.bincount(word, labels[owner], len(words))
    surprise = np.abs(toxic - seen * base) / np.sqrt(seen * base * (1 - base) + 1)
    idf = np.log(1 + n / np.maximum(seen, 1)) * (PLAIN + surprise)
    weight = (1 + np.log(times)) * idf[word]
    weight /= np.sqrt(np.bincount(owner, weight**2, n))[owner]

    order = np.argsort(word, kind="stable")
    stop = np.cumsum(seen)
    top = np.argsort(-seen, kind="stable")[:DENSE]
    row = np.full(len(words), -1)
    row[top] = np.arange(len(top))
    dense = np.zeros((len(top), n), np.float32)
    held = row[word] >= 0
    dense[row[word[held]], owner[held]] = weight[held]
    index = ExampleIndex(words, idf, np.stack([stop - seen, stop], axis=1), owner[order].astype(np.int32),
                         weight[order].astype(np.float32), row, dense, ids, labels, base,
                         np.zeros(0), np.zeros(0))
    ends = np.cumsum(size)
    raw = []
    for low in range(0, n, QUERIES):
        own = [(word[b - k:b], weight[b - k:b]) for b, k in zip(ends[low:low + QUERIES],
                                                               size[low:low + QUERIES], strict=True)]
        raw += [index.vote(*found) for found in index.search(own, skip=low)]
    return _calibrated(index, np.array(raw))


def _calibrated(index: ExampleIndex, raw: np.ndarray) -> ExampleIndex:
    """Map raw votes to the share of toxic examples around them, rising."""
    known = raw >= 0
    order = np.argsort(raw[known], kind="stable")
    bins = np.array_split(order, min(10, max(1, len(order) // 30)))
    votes = np.array([raw[known][b].mean() for b in bins if len(b)] or [0.0, 1.0])
    shares = np.array([(index.labels[known][b].sum() + 0.5) / (len(b) + 1) for b in bins if len(b)]
                      or [0.0, 1.0])
    return ExampleIndex(**{**index.__dict__, "votes": votes, "shares": np.maximum.accumulate(shares)})


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic") -> ExampleIndex:
    """Index about ``EXAMPLES`` labelled documents at most, by all their words.

    Labels other than 0 and 1 are ignored; an id with several labels is toxic
    if one of them says so.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(id_col).agg(F.max(label_col).alias("label"))
    # The sample has a bounded number of rows, so it may be broadcast.
    chosen = F.broadcast(known.join(bounded_sample(known, id_col, EXAMPLES), id_col))
    texts = docs.select(id_col, F.col(text_col).alias("text")).join(chosen, id_col)
    counted = map_texts(texts, _counted, [field("hashes", "array<long>"), field("times", "array<int>")],
                        keep=[id_col, "label"])
    found = counted.withColumnRenamed(id_col, "id").dropDuplicates(["id"]).toArrow().sort_by("id")
    hashes, times = (found[c].combine_chunks() for c in ("hashes", "times"))
    index = build_index(found["id"].to_numpy(), found["label"].to_numpy().astype(float),
                        hashes.value_lengths().to_numpy(), hashes.flatten().to_numpy().view(np.uint64),
                        times.flatten().to_numpy())
    return replace(index, id_type=docs.schema[id_col].dataType.simpleString())


def _counted(texts: list) -> list:
    """Each text's distinct words, and how often they occur."""
    hashes, at = word_hashes(texts, bare=True, stem=STEM)
    counts = [np.unique(hashes[a:b], return_counts=True) for a, b in zip(at[:-1], at[1:], strict=True)]
    return [list_array([words for words, _ in counts]), list_array([n for _, n in counts], np.int32)]


def score_toxicity(docs: DataFrame, index: ExampleIndex, *, text_col: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 from 0.5) and ``evidence``.

    ``evidence`` lists the nearest examples with their cosine and label.  A
    text without any word of the examples, a null text included, gets the share
    of toxic examples.
    """
    def score(texts):
        hashes, at = word_hashes(texts, bare=True, stem=STEM)
        scores, evidence = np.full(len(texts), index.no_match), [[] for _ in texts]
        queries = [index.query(hashes[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
        for i, (found, cosine) in enumerate(index.search(queries)):
            if not len(found):
                continue
            scores[i] = np.interp(index.vote(found, cosine), index.votes, index.shares)
            evidence[i] = [{"example": index.ids.item(k), "cosine": float(c), "label": int(index.labels[k])}
                           for k, c in zip(found, cosine, strict=True)]
        return [scores, (scores >= 0.5).astype(np.int32), evidence]

    return map_texts(docs, score, [
        field("score", "double"), field("predicted", "int"),
        field("evidence", f"array<struct<example:{index.id_type},cosine:double,label:int>>")],
        text=text_col, keep=keep)
