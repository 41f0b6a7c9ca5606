"""Vectors found by hashing against a comparison of all pairs."""

import numpy as np
import pytest

from shelfwise.llm import nearest_vectors as nv

SCHEMA = "vec_id long, embedding array<float>, rank string"


def table(spark, x, extra=()):
    rows = [(i, [float(v) for v in row], "clashes") for i, row in enumerate(x)]
    return spark.createDataFrame([*rows, *extra], SCHEMA)


def true_neighbours(x, query, k):
    x = np.asarray(x, np.float32).astype(float)
    scores = (x * x[query]).sum(axis=1)
    scores[query] = -np.inf
    order = np.lexsort((np.arange(len(x)), -scores))[:min(k, len(x) - 1)]
    return [(int(i), scores[i]) for i in order]


def checked_recall(rows, x, queries, k):
    """Share of true neighbours found; scores, order and ranks must be right."""
    found = {q: [] for q in queries}
    for row in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(found[row.query_id])
    hits = total = 0
    for q, own in found.items():
        want = true_neighbours(x, q, k)
        assert len(own) == len(want)
        assert own == sorted(own, key=lambda pair: (-pair[1], pair[0]))
        exact = np.asarray(x, np.float32).astype(float)
        assert np.allclose([s for _, s in own], [exact[q] @ exact[i] for i, _ in own])
        hits += len({i for i, _ in own} & {i for i, _ in want})
        total += len(want)
    return hits / total


@pytest.mark.parametrize("lengths", ["equal", "varied"])
def test_recall_against_all_pairs(spark, lengths):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 24)) + 2 * rng.normal(size=(30, 24))[rng.integers(0, 30, 3000)]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    if lengths == "varied":
        x *= rng.uniform(0.5, 3, (3000, 1))
    vectors = table(spark, x)
    found = nv.nearest_vectors(vectors, vectors.where("vec_id % 10 = 0"), k=10)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert checked_recall(found.collect(), x, range(0, 3000, 10), 10) >= 0.9


def test_many_copies_of_one_vector(spark, monkeypatch):
    """A bucket with most rows is compared in blocks; ties go to smaller ids."""
    monkeypatch.setattr(nv, "BLOCK", 100)
    monkeypatch.setattr(nv, "QUERIES", 7)
    x = np.random.default_rng(2).normal(size=(900, 8))
    x[300:] = x[0]
    vectors = table(spark, x)
    rows = nv.nearest_vectors(vectors, vectors.where("vec_id % 9 = 0"), k=5).collect()
    assert checked_recall(rows, x, range(0, 900, 9), 5) >= 0.9
    assert [r.vec_id for r in sorted(rows) if r.query_id == 450] == [0, 300, 301, 302, 303]


def test_odd_rows_take_no_part(spark):
    x = np.eye(4)[[0, 0, 1, 2, 3]] + 0.1
    odd = [(10, None, None), (20, [0.0] * 4, ""), (30, [1.0, None, 0.0, 0.0], ""), (40, [float("nan")] * 4, ""),
           (50, [float("inf"), 0.0, 0.0, 0.0], ""), (60, [1.0], ""), (70, [], ""), (None, [1.0] * 4, "")]
    vectors = table(spark, x, odd)
    rows = nv.nearest_vectors(vectors, vectors, k=20).collect()
    # Fewer rows than wanted: every query finds all the others.
    assert checked_recall(rows, x, range(5), 20) == 1


def test_repeated_rows_count_once(spark):
    vectors = table(spark, np.eye(3)).union(table(spark, np.eye(3)))
    rows = nv.nearest_vectors(vectors, vectors.where("vec_id = 1")).collect()
    assert [(r.rank, r.vec_id, r.score) for r in sorted(rows)] == [(1, 0, 0.0), (2, 2, 0.0)]


def test_nothing_to_search(spark):
    vectors = table(spark, np.eye(3))
    for index, queries in ((vectors, vectors.limit(0)), (vectors.limit(0), vectors)):
        assert nv.nearest_vectors(index, queries).collect() == []


def test_finer_tables_for_more_vectors():
    assert nv.hash_widths(500, 64) == [(128,)]
    assert nv.hash_widths(10_000_000, 64) == [(128, 128, 2), (128, 128), (128,)]
