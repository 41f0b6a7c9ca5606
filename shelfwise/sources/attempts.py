"""Write-once outputs: every write goes to a fresh attempt folder.

Nothing is ever overwritten or deleted.  A writer puts its output in
``<slot>/attempt=<id>``; the attempt counts once Spark has committed it
(``_SUCCESS`` exists).  Readers take one committed attempt per slot, so a
retried step or a replayed micro-batch never double-counts and an
interrupted attempt is simply ignored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder in its file system."""
    p, fs = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a glob, sorted by path."""
    p, fs = _fs(spark, pattern)
    return sorted(s.getPath().toString() for s in fs.globStatus(p) or [] if s.isDirectory())


def committed_attempts(spark: SparkSession, pattern: str) -> list[str]:
    """Committed attempt folders matching ``pattern`` (a glob ending in
    ``attempt=*``), sorted by path."""
    p, fs = _fs(spark, pattern + "/_SUCCESS")
    found = fs.globStatus(p)
    if found is None:
        return []
    return sorted(str(s.getPath().getParent().toString()) for s in found)


def write_attempt(df: DataFrame, slot: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` to a fresh attempt folder of ``slot``; returns its path."""
    path = f"{slot}/attempt={uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.format(fmt).save(path)
    return path


def first_committed(spark: SparkSession, slot: str) -> str | None:
    """One committed attempt of ``slot`` (the first by name), if any."""
    found = committed_attempts(spark, f"{slot}/attempt=*")
    return found[0] if found else None


def one_per_slot(spark: SparkSession, pattern: str) -> list[str]:
    """For slots matching ``pattern`` (a glob of slot folders), one committed
    attempt each."""
    chosen: dict[str, str] = {}
    for path in committed_attempts(spark, f"{pattern}/attempt=*"):
        slot = path.rsplit("/attempt=", 1)[0]
        chosen.setdefault(slot, path)
    return [chosen[k] for k in sorted(chosen)]
