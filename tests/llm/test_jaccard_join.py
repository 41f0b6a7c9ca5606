"""Similar documents against a comparison of all pairs."""

import random

import pytest

from shelfwise.llm import jaccard_join
from shelfwise.llm.components import connected_components


def sets_of(text, words):
    found = (text or "").lower().split()
    if not found:
        return set()
    return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))}


def brute_force(rows, words, percent):
    """Component and link count of each row, from all pairs."""
    sets = [sets_of(t, words) for _, t in rows]
    root = list(range(len(rows)))
    links = [0] * len(rows)

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
                links[i] += 1
                links[j] += 1
    lowest = {}
    for i, (key, _) in enumerate(rows):
        lowest[find(i)] = min(lowest.get(find(i), key), key)
    return {key: (len(sets[i]), lowest[find(i)], links[i]) for i, (key, _) in enumerate(rows)}


def corpus(invent):
    rng = random.Random(5)
    passage = invent(40, "passage")
    texts = []
    for base in range(12):
        words = invent(rng.choice([30, 80, 200]), base)
        for copy in range(rng.choice([1, 2, 9])):
            changed = list(words)
            for _ in range(rng.randint(0, 3)):
                changed[rng.randrange(len(changed))] = f"new{rng.random()}"
            texts.append(" ".join(changed))
    texts += [" ".join(invent(120, f"own{i}") + passage) for i in range(15)]
    texts += [texts[0]] * 4 + ["one two", "One  two", "one two three", None, "", " \n", "x " * 300]
    return list(enumerate(texts, start=7))


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in df.collect()}


@pytest.mark.parametrize("limit, size", [("BLOCK", 4), ("BLOCK_SHINGLES", 400)])
def test_equals_comparing_all_pairs(spark, invent, monkeypatch, limit, size):
    monkeypatch.setattr(jaccard_join, limit, size)  # families span several blocks
    rows = corpus(invent)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for words, percent in ((4, 85), (5, 80)):
        found = result(jaccard_join.jaccard_components(docs, words=words, percent=percent))
        assert found == brute_force(rows, words, percent)


def test_near_copies_are_sent_as_their_differences(spark, invent, monkeypatch):
    """Each set of a large family goes to many blocks, so little of it may go there."""
    monkeypatch.setattr(jaccard_join, "BLOCK", 4)
    words = invent(300, 1)
    texts = [" ".join([*words[:i * 9], f"new{i}", *words[i * 9 + 1:]]) for i in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = jaccard_join.document_sets(docs, 4).selectExpr("node", "n_shingles", "1L as copies", "shingles")
    families = sets.selectExpr("node", "0L as family")
    sent = jaccard_join._differences(sets, families).selectExpr("sum(size(differing))", "sum(n_shingles)").first()
    assert 0 < sent[0] < sent[1] / 20
    links = jaccard_join.similar_sets(sets, families, 85).groupBy("node").sum("n_links").collect()
    assert [r[1] for r in links] == [29] * 30


def test_empty_table_and_clashing_columns(spark):
    schema = "doc_id long, text string, node long, shingles string, component_id string"
    empty = spark.createDataFrame([], schema)
    assert jaccard_join.jaccard_components(empty).count() == 0
    two = spark.createDataFrame([(1, "a b c", 5, "x", None), (2, "a b c", 6, None, "y")], schema)
    assert result(jaccard_join.jaccard_components(two)) == {1: (1, 1, 1), 2: (1, 1, 1)}


def test_components_of_a_long_chain(spark):
    edges = spark.range(60).selectExpr("id as a", "id + 1 as b").union(
        spark.createDataFrame([(100, 101), (101, 100), (5, 5), (None, 3)], "a long, b long"))
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_rows_without_an_id_are_linked(spark, invent):
    """A near copy is found whichever of the two lacks its id, or both."""
    words = invent(300, 1)
    near = " ".join([*words[:-1], "other"])
    for ids in ((None, 4), (4, None), (None, None)):
        docs = spark.createDataFrame([(ids[0], " ".join(words)), (ids[1], near), (9, " ".join(invent(300, 2)))],
                                     "doc_id long, text string")
        rows = jaccard_join.jaccard_components(docs).collect()
        assert sorted(r.n_links for r in rows) == [0, 1, 1]
        assert {r.component_id for r in rows if r.n_links} == {max((i for i in ids if i), default=None)}
