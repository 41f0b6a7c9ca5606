"""Nearest vectors by inner product, found by cross-polytope hashing.

Fast Hadamard transforms with random signs stand in for random rotations.  A
unit vector's hash is the signed axis that its rotation is nearest to; each
table combines as many of these hashes as give buckets of a few hundred
vectors.  A query looks into its best buckets of every table, in the order of
its own coordinates on their axes, and all vectors found are compared with it
exactly.  Vectors of different lengths get one more coordinate that brings them
to equal length, which turns the largest inner product into the smallest angle.

How many buckets a query has to visit depends on the data: few where vectors
form clusters, many where they are spread evenly.  It is therefore measured.  A
bounded sample of queries is compared with all vectors, and the number of buckets
is the least that finds the wanted share of their true neighbours.

A bucket is compared in blocks of bounded size, so one that holds a large part
of all vectors spreads over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.textual import if_small, stored

TABLES = 2
# Vectors wanted in a bucket; rows of one compared block; queries in it.
BUCKET, BLOCK, QUERIES = 512, 4096, 1024
# Queries whose true neighbours set the number of visited buckets, and the
# share of these neighbours to find.
SAMPLE, RECALL = 256, 0.95
# Buckets of one table that a query may visit before coarser ones are used.
MOST_PROBES = 256
FOUND = "query_id bigint, vec_id bigint, score double"


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long vectors as one matrix of doubles."""
    chunks = vectors.chunks if isinstance(vectors, pa.ChunkedArray) else [vectors]
    flat = [np.asarray(c.flatten(), dtype=np.float64) for c in chunks]
    return np.concatenate(flat).reshape(len(vectors), -1)


def _rotated(x: np.ndarray, seed: int) -> np.ndarray:
    """Pseudo-random rotation: random signs and a Hadamard transform, thrice."""
    n, size = x.shape
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, size)) / np.sqrt(size)
    for flip in signs:
        x, half = x * flip, 1
        while half < size:
            pairs = x.reshape(n, -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
            half *= 2
        x = x.reshape(n, size)
    return x


@dataclass(frozen=True)
class PolytopeHash:
    """The hash tables' shape: the vectors' greatest length (None: all are
    equally long), and the signed axes that each combined hash chooses from."""
    greatest: float | None
    axes: tuple[int, ...]

    def _scores(self, x: np.ndarray, table: int, *, query: bool) -> list[np.ndarray]:
        """Coordinates of vectors on the signed axes of one table's hashes."""
        length = np.linalg.norm(x, axis=1, keepdims=True)
        parts = [x / length]
        if self.greatest:
            share = np.minimum(length / self.greatest, 1)
            parts = [parts[0], np.zeros_like(share)] if query else [parts[0] * share, np.sqrt(1 - share**2)]
        width = sum(p.shape[1] for p in parts)
        padding = np.zeros((len(x), (1 << (width - 1).bit_length()) - width))
        unit = np.concatenate([*parts, padding], axis=1)
        turned = [_rotated(unit, 1000 * table + i)[:, :n // 2] for i, n in enumerate(self.axes)]
        return [np.stack([t, -t], axis=2).reshape(len(x), -1) for t in turned]

    def buckets(self, x: np.ndarray, table: int) -> np.ndarray:
        """The bucket of every vector."""
        bucket = np.zeros(len(x), np.int64)
        for scores in self._scores(x, table, query=False):
            bucket = bucket * scores.shape[1] + scores.argmax(axis=1)
        return bucket

    def probes(self, x: np.ndarray, table: int, n: int) -> np.ndarray:
        """The ``n`` best buckets of every query, best first."""
        bucket, total = np.zeros((len(x), 1), np.int64), np.zeros((len(x), 1))
        for scores in self._scores(x, table, query=True):
            both = (total[:, :, None] + scores[:, None, :]).reshape(len(x), -1)
            best = np.argsort(-both, axis=1, kind="stable")[:, :n]
            before, axis = np.divmod(best, scores.shape[1])
            bucket = np.take_along_axis(bucket, before, 1) * scores.shape[1] + axis
            total = np.take_along_axis(both, best, 1)
        return bucket


def hash_widths(n_vectors: int, size: int, per_bucket: int = BUCKET) -> list[tuple[int, ...]]:
    """Numbers of signed axes of the combined hashes, finest tables first.

    There is always one whole cross-polytope of ``size`` axes; more hashes follow
    until a bucket holds ``per_bucket`` vectors on average.
    """
    widths, choices = (2 * size,), []
    while True:
        choices.append(widths)
        missing = n_vectors / per_bucket / float(np.prod(widths, dtype=float))
        if missing <= 1 or len(widths) == 5:
            return choices[::-1]
        widths += (min(2 * size, 1 << int(np.ceil(np.log2(missing)))),)


def _nearest(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
             k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` nearest of some vectors, as numbers of queries and
    vectors and their inner products; equal ones go to the smaller id."""
    found = []
    for a in range(0, len(queries), 64):
        part = queries[a:a + 64]
        products = part @ x.T
        products[query_ids[a:a + 64, None] == ids] = -np.inf
        bound = np.partition(products, -min(k, len(x)), axis=1)[:, -min(k, len(x))]
        # Products come out a little different by a block's shape, so all
        # near the bound are computed again, each in the same order.
        slack = 1e-9 * (1 + np.abs(bound))
        near = (products >= (bound - slack)[:, None]) & (products > -np.inf)
        q, v = np.nonzero(near)
        score = (part[q] * x[v]).sum(axis=1)
        order = np.lexsort((ids[v], -score, q))
        q, v, score = q[order], v[order], score[order]
        first = np.arange(len(q)) - np.searchsorted(q, q) < k
        found.append((q[first] + a, v[first], score[first]))
    return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows with an id and a finite vector other than zero, as ``id, vector``."""
    return (vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").alias("vector"))
            .where("id is not null and vector is not null "
                   "and forall(vector, x -> x is not null and abs(x) < double('infinity')) "
                   "and exists(vector, x -> x <> 0)"))


def _sample_neighbours(index: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple:
    """The true neighbours of a few queries, by comparing them with all rows."""
    def compare(batches):
        for batch in batches:
            x, own = _matrix(batch.column(1)), np.asarray(batch.column(0))
            q, v, score = _nearest(own, x, ids, queries, k)
            yield pa.RecordBatch.from_arrays(
                [pa.array(q), pa.array(own[v]), pa.array(score), batch.column(1).take(pa.array(v))],
                names=["query", "id", "score", "vector"])

    vector_type = index.schema["vector"].dataType.simpleString()
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    rows = (index.select("id", "vector")
            .mapInArrow(compare, f"query bigint, id bigint, score double, vector {vector_type}")
            .withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k)
            .select("query", "vector").toArrow())
    return np.asarray(rows["query"]), rows["vector"]


def fit_hash(index: DataFrame, queries: DataFrame, k: int, *, recall: float = RECALL,
             tables: int = TABLES) -> tuple[PolytopeHash, int]:
    """Choose the hash and the number of buckets to visit in each table, so
    that ``recall`` of the sampled queries' neighbours are found."""
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    n, least, greatest = index.agg(F.count(F.lit(1)), F.min(length), F.max(length)).first()
    sample = queries.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
    x, ids = _matrix(sample["vector"]), np.asarray(sample["id"])
    equal = least > greatest * (1 - 1e-6)
    size = 1 << (x.shape[1] - equal).bit_length()
    owner, neighbours = _sample_neighbours(index, ids, x, k)
    for axes in hash_widths(n, size):
        shape = PolytopeHash(None if equal else greatest, axes)
        most = min(MOST_PROBES, int(np.prod(axes)))
        needed = np.full(len(owner), np.iinfo(np.int64).max)
        for table in range(tables if len(owner) else 0):
            visited = shape.probes(x, table, most)[owner]
            hit = visited == shape.buckets(_matrix(neighbours), table)[:, None]
            needed = np.minimum(needed, np.where(hit.any(axis=1), hit.argmax(axis=1) + 1, needed))
        probes = int(np.quantile(needed, recall, method="higher")) if len(needed) else 1
        if probes <= most:
            return shape, probes
    return shape, int(np.prod(axes))


def _hashed(rows: DataFrame, find, tables: int) -> DataFrame:
    """One row ``(table, bucket, id, vector)`` for every bucket that ``find``
    gives a vector in each table."""
    schema = f"table int, bucket bigint, id bigint, vector {rows.schema['vector'].dataType.simpleString()}"

    def run(batches):
        for batch in batches:
            for a in range(0, len(batch), 2048):
                part = batch.slice(a, 2048)
                x = _matrix(part.column(1))
                for table in range(tables):
                    buckets = find(x, table).reshape(len(x), -1)
                    rows_of = pa.array(np.repeat(np.arange(len(x)), buckets.shape[1]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(buckets.size, table, np.int32)), pa.array(buckets.ravel()),
                         part.column(0).take(rows_of), part.column(1).take(rows_of)],
                        names=["table", "bucket", "id", "vector"])

    return rows.select("id", "vector").mapInArrow(run, schema)


def _compared(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Compare vectors and queries that share a bucket; returns each query's
    ``k`` nearest as ``query_id, rank, vec_id, score``."""
    bucket = ["table", "bucket"]
    sizes = (index.groupBy(bucket).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
             .join(queries.groupBy(bucket).agg(F.ceil(F.count(F.lit(1)) / QUERIES).alias("sets")), bucket))
    sizes = if_small(stored(sizes, "bucket_sizes"))

    def dealt(rows, own, other):
        """Deal a bucket's rows over its own blocks, and copy them to each
        block of the other side."""
        part = F.pmod(F.xxhash64("id", F.lit(own)), F.col(own)).alias(own)
        return rows.join(sizes, bucket).select(
            *bucket, "id", "vector", part, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other))

    def compare(vectors: pa.Table, asked: pa.Table) -> pa.Table:
        if not (len(vectors) and len(asked)):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        ids, query_ids = np.asarray(vectors["id"]), np.asarray(asked["id"])
        q, v, score = _nearest(ids, _matrix(vectors["vector"]), query_ids, _matrix(asked["vector"]), k)
        return pa.table({"query_id": query_ids[q], "vec_id": ids[v], "score": score})

    key = [*bucket, "blocks", "sets"]
    found = (dealt(index, "blocks", "sets").groupBy(key)
             .cogroup(dealt(queries, "sets", "blocks").groupBy(key)).applyInArrow(compare, FOUND))
    # A vector found in several tables has one rank.
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.dense_rank().over(nearest)).where(F.col("rank") <= k)
            .groupBy("query_id", "rank").agg(F.first("vec_id").alias("vec_id"), F.first("score").alias("score")))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, *, id_col: str = "vec_id",
                    vector_col: str = "embedding", recall: float = RECALL, tables: int = TABLES) -> DataFrame:
    """For each row of ``queries``, the ``k`` rows of ``vectors`` with the
    largest inner product, except the row with its own id.

    Returns ``query_id, rank, vec_id, score``, ranked from 1; of equal scores the
    smaller id comes first.  About ``recall`` of the true neighbours are found.
    A query that finds fewer than ``k`` is compared with all vectors.

    Ids are whole numbers.  Rows without an id, and vectors that are null, zero
    or hold a null or non-finite number take no part, nor do vectors whose size
    is not the commonest one.  Equal rows count once; of several queries with one
    id the smallest vector counts.
    """
    index = _usable(vectors, id_col, vector_col)
    size = F.size("vector")
    common = index.groupBy(size.alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size_is_common = size == F.lit(common["size"] if common else 0)
    index = stored(index.where(size_is_common), "vectors")
    asked = stored(_usable(queries, id_col, vector_col).where(size_is_common)
                   .groupBy("id").agg(F.min("vector").alias("vector")), "queries")
    if common is None or asked.isEmpty():
        return asked.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")

    shape, probes = fit_hash(index, asked, k, recall=recall, tables=tables)
    found = stored(_compared(_hashed(index, shape.buckets, tables),
                             _hashed(asked, lambda x, table: shape.probes(x, table, probes), tables), k), "found")
    few = stored(asked.join(found.where(F.col("rank") == k), asked["id"] == found["query_id"], "left_anti"), "few")
    if not few.isEmpty():
        everywhere = [F.lit(0).alias("table"), F.lit(0).cast("long").alias("bucket"), "id", "vector"]
        rest = _compared(index.select(everywhere), few.select(everywhere), k)
        found = found.join(few, few["id"] == found["query_id"], "left_anti").unionByName(rest)
    return found.select("query_id", "rank", "vec_id", "score")
