"""Runs of repeated words equal those of a plain search over all periods."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm import periodic_runs


def plain_runs(words, least, repeats):
    """Every run, by comparing the words with themselves at every shift."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, repeats * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 6), st.integers(0, 5),
       st.sampled_from([(2, 2), (6, 3), (24, 3), (9, 4)]))
def test_automaton_equals_a_plain_search(words, period, times, limits):
    words = words + (words[-period:] or [0]) * times + words[:3]
    assert periodic_runs.runs_of(words, *limits) == plain_runs(words, *limits)


def test_whole_texts_are_searched(spark, invent):
    verse, prose = invent(7, 1), invent(300, 2)
    texts = [
        " ".join(prose[:40] + verse * 5 + prose[40:]),
        "\t ha " * 30,
        "\n".join(prose),
        " ".join(prose * 2),                     # twice is no run
        " ".join((invent(4000, 3) * 6)[:20000]),  # a very long loop
        "", "  \n", None,
        " ".join(verse * 4), " ".join(verse * 4),
        "x y " * 11 + "x",                        # 23 words: one too few
    ]
    docs = spark.createDataFrame([(7, "kept", t) for t in texts], "doc_id int, Runs string, text string")
    docs = docs.repartition(3).withColumn("runs_", docs["Runs"]).drop("Runs")
    rows = periodic_runs.find_runs(docs).collect()
    assert len(rows) == len(texts) and {r.runs_ for r in rows} == {"kept"}
    by_text = {r.text: r for r in rows}
    for text in texts:
        words = (text or "").split()
        runs = [tuple(r) for r in by_text[text].runs]
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert runs == (plain_runs(words, 24, 3) if len(words) < 5000 else [(0, 20000, 4000)])
        assert by_text[text].collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_summary_names_the_strongest_run(spark):
    none = hashlib.sha256(b"").hexdigest()
    runs = [(0, 30, 10), (40, 28, 4), (90, 35, 5), (200, 14, 2)]
    found = spark.createDataFrame([(1, runs, "a b"), (2, [], "")], f"id int, runs {periodic_runs.RUNS}, collapsed string")
    first, second = sorted(periodic_runs.summarise_runs(found).collect())
    lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
    assert tuple(first) == (1, 4, 40, 28, 4, 7000, hashlib.sha256(lines.encode()).hexdigest(),
                            hashlib.sha256(b"a b").hexdigest())
    assert tuple(second) == (2, 0, None, None, None, None, none, none)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert periodic_runs.summarise_runs(periodic_runs.find_runs(docs, keep=["doc_id"])).collect() == []
