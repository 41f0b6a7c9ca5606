"""Helpers shared by the text operators: batched text mapping, word and
shingle hashing in NumPy, stored intermediates and bounded samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.session import scratch_path

# Texts are handled in slices of about this many characters, so that the
# working arrays of one task stay small whatever the batch holds.
SLICE_CHARS = 250_000

TEXT = "_text_"


def field(name: str, type_name: str) -> T.StructField:
    return T.StructField(name, T._parse_datatype_string(type_name))


def text_slices(texts: list[str | None], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of rows holding about ``limit`` characters each."""
    return slices([len(text or "") for text in texts], limit)


def slices(sizes: list[int], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of rows whose sizes add up to about ``limit``."""
    start, size = 0, 0
    for i, own in enumerate(sizes):
        size += own
        if size >= limit:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(sizes):
        yield start, len(sizes)


def map_texts(df: DataFrame, fn: Callable[[list], list], fields: list[T.StructField], *,
              text: str | Column = "text", keep: list[str] | None = None) -> DataFrame:
    """Append columns computed from whole texts, in Arrow batches.

    ``fn`` takes a list of texts (null: None) and returns one sequence per
    field.  ``keep`` names the columns that stay (default: all).  A new
    column replaces a kept one of the same name.  No rows move or go.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    source = F.col(f"`{text}`") if isinstance(text, str) else text
    picked = df.select(source.cast("string").alias(TEXT), *[F.col(f"`{c}`") for c in kept])
    schema = T.StructType([*picked.schema.fields[1:], *fields])

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema
        target = to_arrow_schema(T.StructType(fields))
        for batch in batches:
            texts = batch.column(0)
            # Only one slice at a time exists as Python strings.
            for a, b in slices(pc.fill_null(pc.utf8_length(texts), 0).to_pylist()):
                made = [pa.array(values, type=f.type)
                        for values, f in zip(fn(texts.slice(a, b - a).to_pylist()), target, strict=True)]
                rest = [c.slice(a, b - a) for c in batch.columns[1:]]
                yield pa.RecordBatch.from_arrays([*rest, *made], names=schema.names)
        # The worker process lives on for other tasks.
        pa.default_memory_pool().release_unused()

    return picked.mapInArrow(run, schema)


def stored(df: DataFrame, name: str = "corpus") -> DataFrame:
    """Write ``df`` to a new table in the shared checkpoint folder and read
    it back: computed once, with no lineage for a lost executor to redo."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def if_small(ids: DataFrame, rows: int = 4_000_000) -> DataFrame:
    """Offer a table of ids for broadcast if it has at most ``rows`` rows.

    Joined texts then need not move.  Beyond that Spark shuffles both sides,
    after its own run-time filter on the larger one.
    """
    return F.broadcast(ids) if ids.count() <= rows else ids


def bounded_sample(df: DataFrame, key: str, bound: int) -> DataFrame:
    """About ``bound`` of the distinct ``key`` values, or all if there are
    fewer; which ones depends on their hash alone."""
    ids = df.select(key).where(F.col(key).isNotNull()).distinct()
    n = ids.count()
    if n <= bound:
        return ids
    share = int(bound / n * 2**32)
    return ids.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(2**32)) < share)


def in_fold(key: str | Column, folds: int = 5) -> Column:
    """True for rows held out from training: crc32 of the key as text is
    divisible by ``folds``.  A null key is not held out."""
    col = F.col(key) if isinstance(key, str) else key
    return F.coalesce(F.crc32(col.cast("string").cast("binary")) % folds == 0, F.lit(False))


# ---- hashing ------------------------------------------------------------
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(_SPACES)] = True
# Every ASCII character but letters and digits.
_IS_MARK = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and their inverses."""
    if len(_powers[0]) < n:
        inverse = np.uint64(pow(int(_ODD), -1, 2**64))
        for k, base in enumerate((_ODD, inverse)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def word_hashes(texts: list[str | None], *, bare: bool = False,
                stem: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and each text's first word as an offset.

    A word is a run of characters other than space and tab to carriage
    return, or with ``bare`` other than any ASCII sign; A-Z count as a-z.  With ``stem``, only a word's first bytes count.  Offsets
    have one entry more than texts.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    ends = np.cumsum([len(r) + 1 for r in raw])
    data = _LOWER[np.frombuffer(b" ".join(raw) + b" ", dtype=np.uint8)]
    inside = ~(_IS_MARK if bare else _IS_SPACE)[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, stops = edges[::2], edges[1::2]
    if stem:
        stops = np.minimum(stops, starts + stem)
    power, inverse = _power_tables(len(data))
    total = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_CODES[data] * power, dtype=np.uint64)])
    hashes = mix((total[stops] - total[starts]) * inverse[starts]
                 + (stops - starts).astype(np.uint64))
    return hashes, np.concatenate([[0], np.searchsorted(starts, ends)])


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Each text's distinct word shingles as sorted 64-bit hashes.

    A text with fewer than ``words`` words has its whole sequence as its
    only shingle; one without words has none.
    """
    hashes, at = word_hashes(texts)
    weights = mix(np.arange(11, 11 + words, dtype=np.uint64)) | np.uint64(1)
    n = max(len(hashes) - words + 1, 0)
    rolled = np.zeros(n, np.uint64)
    for k in range(words):
        rolled += hashes[k:k + n] * weights[k]
    rolled = mix(rolled)
    sets = []
    for a, b in zip(at[:-1], at[1:], strict=True):
        if b - a >= words:
            sets.append(np.unique(rolled[a:b - words + 1]))
        elif b > a:
            sets.append(mix((hashes[a:b] * weights[:b - a]).sum(dtype=np.uint64, keepdims=True)
                            + np.uint64(b - a)))
        else:
            sets.append(hashes[:0])
    return sets


def list_array(parts: list[np.ndarray], dtype=np.int64) -> pa.Array:
    """An Arrow list array of NumPy arrays."""
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    flat = np.concatenate(parts) if parts else np.zeros(0, dtype)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(dtype) if
                                    flat.dtype.itemsize == np.dtype(dtype).itemsize
                                    else flat.astype(dtype)))
