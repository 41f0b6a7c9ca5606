"""Runs of repeated word sequences inside a text, such as a looping generator
leaves behind.

A run is a stretch of consecutive words in which words one period apart are
equal, as far as that holds in both directions.  Long runs are found with a
suffix automaton: the suffixes that end at a word lie on one path of its link
tree, and each stretch of that path remembers where its suffixes last ended.
Appending a word walks and recolours the path, as the access operation of a
link-cut tree does, with the stretches kept as stacks on the tree's heavy
paths.  A stretch whose longest suffix is ``n`` words long and last ended
``p <= n`` words ago is a square, and ``n + p`` words back from here repeat
with period ``p``; once the next word breaks the period, this is a whole run.

A run repeats whole windows of words at a short distance.  Hashes of all windows
therefore rule out most words of ordinary texts beforehand; the automaton is
built over each connected stretch that is left, which holds its runs entirely.
Its memory grows with that stretch (some 500 bytes a word).
"""

from __future__ import annotations

from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.textual import field, map_texts, mix

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _automaton(words: list) -> tuple[list[int], list[int], list[int]]:
    """Longest suffix length and suffix link of every state of the suffix
    automaton, and the state of each prefix."""
    longest, link, steps, prefixes = [0], [-1], [{}], []
    last = 0
    for n, word in enumerate(words, 1):
        new = len(longest)
        longest.append(n)
        link.append(0)
        steps.append({})
        at = last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = new
            at = link[at]
        if at >= 0:
            old = steps[at][word]
            if longest[old] != longest[at] + 1:
                copy = len(longest)
                longest.append(longest[at] + 1)
                link.append(link[old])
                steps.append(steps[old].copy())
                link[old] = copy
                while at >= 0 and steps[at].get(word) == old:
                    steps[at][word] = copy
                    at = link[at]
                old = copy
            link[new] = old
        prefixes.append(new)
        last = new
    return longest, link, prefixes


def _heavy_heads(longest: list[int], link: list[int]) -> list[int]:
    """For every state, the top of its heavy path in the link tree."""
    order = np.argsort(longest, kind="stable").tolist()
    size, heavy = [1] * len(link), [0] * len(link)
    for state in reversed(order[1:]):
        above = link[state]
        size[above] += size[state]
        if not heavy[above] or size[state] > size[heavy[above]]:
            heavy[above] = state
    heads = list(range(len(link)))
    for state in order[1:]:
        if heavy[link[state]] == state:
            heads[state] = heads[link[state]]
    return heads


def runs_of(words: list, least: int = 24, repeats: int = 3) -> list[tuple[int, int, int]]:
    """All runs of a word sequence as sorted ``(start, length, period)``, at
    least ``least`` words and ``repeats`` (2 or more) smallest periods long."""
    longest, link, prefixes = _automaton(words)
    heads = _heavy_heads(longest, link)
    # Per heavy path, its coloured stretches from the bottom to the top: the
    # longest suffix in each, and the word at which its suffixes last ended.
    colours: dict[int, list[tuple[int, int]]] = {}
    found: dict[tuple[int, int], int] = {}
    n_words = len(words)
    for now, state in enumerate(prefixes):
        while state > 0:
            head, depth = heads[state], longest[state]
            path = colours.setdefault(head, [])
            reached = 0
            while path and reached < depth:
                reached, before = path[-1]
                if reached <= depth:
                    path.pop()
                else:  # the lower part of this stretch keeps its colour
                    reached = depth
                period = now - before
                length = reached + period
                if (length >= repeats * period and length >= least
                        and (now + 1 == n_words or words[now + 1] != words[now + 1 - period])):
                    found[now, period] = max(found.get((now, period), 0), length)
            path.append((depth, now))
            state = link[head]
    return sorted((end - length + 1, length, period) for (end, period), length in found.items())


def _repetitive(words: np.ndarray, at: np.ndarray, least: int, repeats: int) -> np.ndarray:
    """Edges of the stretches that may hold runs, as pairs of word numbers.

    Inside a run, every word lies in a window of ``least * (repeats - 1) /
    repeats`` words that occurs again within a period.
    """
    width = -(-least * (repeats - 1) // repeats)
    n = len(words) - width + 1
    if n < 2:
        return np.zeros((0, 2), np.int64)
    sizes = np.diff(at)
    text = np.repeat(np.arange(len(sizes)), sizes)
    codes = mix(words.astype(np.uint64) + np.uint64(1))
    rolled = mix(text[:n].astype(np.uint64))
    for k, weight in enumerate(mix(np.arange(7, 7 + width, dtype=np.uint64)) | np.uint64(1)):
        rolled += codes[k:k + n] * weight
    inside = np.flatnonzero(text[:n] == text[width - 1:])
    order = inside[np.argsort(rolled[inside], kind="stable")]
    near = ((rolled[order[1:]] == rolled[order[:-1]])
            & ((order[1:] - order[:-1]) * repeats <= sizes[text[order[1:]]]))
    windows = np.union1d(order[1:][near], order[:-1][near])
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, windows, 1)
    np.add.at(cover, windows + width, -1)
    covered = np.cumsum(cover)[:-1] > 0
    # Neighbouring texts are told apart by a break at each text's first word.
    fresh = np.zeros(len(words), bool)
    fresh[at[:-1][sizes > 0]] = True
    before = np.concatenate([[False], covered[:-1]])
    after = np.concatenate([covered[1:] & ~fresh[1:], [False]])
    starts = np.flatnonzero(covered & (~before | fresh))
    ends = np.flatnonzero(covered & ~after) + 1
    return np.stack([starts, ends], axis=1)[ends - starts >= least]


def find_runs(docs: DataFrame, *, least: int = 24, repeats: int = 3, text_col: str = "text",
              keep: list[str] | None = None) -> DataFrame:
    """Add each whole text's ``runs`` and its text without them.

    Words are separated by spaces and tabs to carriage returns, and are numbered
    from 0.  ``runs`` holds every run of at least ``least`` words and
    ``repeats`` periods, by start and period.  ``collapsed`` holds the words
    joined by one space, each run cut down to its first period.  A text that is
    null or has no words has no runs and an empty ``collapsed``.
    """
    if repeats < 2:
        raise ValueError("a run repeats its words at least twice")

    def find(texts):
        split = [(t or "").encode("utf-8", "surrogatepass").split() for t in texts]
        flat = list(chain.from_iterable(split))
        codes = {word: i for i, word in enumerate(dict.fromkeys(flat))}
        words = np.fromiter(map(codes.__getitem__, flat), np.int64, len(flat))
        at = np.concatenate([[0], np.cumsum([len(s) for s in split])]).astype(np.int64)
        runs: list[list] = [[] for _ in texts]
        for a, b in _repetitive(words, at, least, repeats).tolist():
            text = int(np.searchsorted(at, a, "right")) - 1
            first = a - int(at[text])
            runs[text] += [(first + s, n, p) for s, n, p in runs_of(words[a:b].tolist(), least, repeats)]
        collapsed = []
        for own, text_words in zip(runs, split, strict=True):
            if own:
                kept = np.ones(len(text_words), bool)
                for start, length, period in own:
                    kept[start + period:start + length] = False
                text_words = [w for w, k in zip(text_words, kept.tolist(), strict=True) if k]
            collapsed.append(b" ".join(text_words).decode("utf-8", "replace"))
        return [[[dict(zip(("start", "length", "period"), run, strict=True)) for run in own]
                 for own in runs], collapsed]

    return map_texts(docs, find, [field("runs", RUNS), field("collapsed", "string")],
                     text=text_col, keep=keep)


def strongest_run(runs: str | Column = "runs") -> Column:
    """The run with the most repetitions (then the first, then the one with
    the shortest period) of an array of runs; null if it is empty."""
    def order(a: Column, b: Column) -> Column:
        more = b["length"] * a["period"] - a["length"] * b["period"]
        return F.coalesce(*[F.nullif(F.signum(d), F.lit(0.0)) for d in
                            (more, a["start"] - b["start"], a["period"] - b["period"])],
                          F.lit(0.0)).cast("int")
    return F.get(F.array_sort(runs, order), F.lit(0))


def summarise_runs(found: DataFrame) -> DataFrame:
    """Replace ``runs`` and ``collapsed`` by the number of runs, the strongest
    run and SHA-256 digests of both columns.

    ``exponent_milli`` is the strongest run's length over its period in
    thousandths, rounded down.
    """
    rest = [F.col(f"`{c}`") for c in found.columns if c not in ("runs", "collapsed")]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]),
                                                   F.lit("\n")))
    top = found.withColumn("_top", strongest_run())
    return top.select(
        *rest, F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"_top.{name}").alias(name) for name in ("start", "length", "period")],
        F.expr("1000 * _top.length div _top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
