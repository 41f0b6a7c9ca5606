"""Session helpers: recommended settings and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the library relies on: UTC dates, adaptive execution with skew
# handling, and Arrow for the per-SKU model fitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "shelfwise",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Materialised tables and streaming checkpoints live below it, so that a
    lost executor never takes state with it.  The folder is read from the
    session; the library never invents a machine-local one.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example with SparkContext.setCheckpointDir) before running "
            "jobs that write tables or streaming checkpoints")
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name below the shared folder for one run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """Partition count for explicitly repartitioned wide intermediates."""
    try:
        configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        configured = 200
    return max(configured, spark.sparkContext.defaultParallelism)


def reuse(df):
    """Store a table that several branches of one plan read.

    With a checkpoint folder set, the table is computed once, written there as
    compressed Parquet and read back by every branch (its lineage cut); without
    one it is returned unchanged and each branch recomputes it.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        return df
    path = scratch_path(spark, "reused")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
