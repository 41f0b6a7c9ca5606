"""Whole-table row numbers and running sums without a single-partition window.

A window without ``partitionBy`` moves every row into one task.  At SKU
grain that is fine for thousands of rows but not for hundreds of millions.
``global_index`` range-partitions the rows by the sort order and checkpoints
them in the shared folder, so that the ranges are drawn once.  It then numbers
the rows within each range and adds per-range offsets (one small row per range,
broadcast), so the work stays spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import shuffle_partitions


def global_index(df: DataFrame, order: list[Column], index_col: str,
                 running: dict[str, Column] | None = None) -> DataFrame:
    """Add ``index_col`` (1-based position in ``order``) and, for each
    ``running[name]``, the running sum of that value up to and including
    the row.  ``order`` must be a total order (end it with a unique key)."""
    running = running or {}
    n = shuffle_partitions(df.sparkSession)
    parted = (df.repartitionByRange(n, *order)
              .withColumn("_pid", F.spark_partition_id()))
    for name, value in running.items():
        parted = parted.withColumn(f"_v_{name}", value)
    # Ranges are sampled: a second run of this shuffle would draw others.
    parted = parted.checkpoint()
    w = Window.partitionBy("_pid").orderBy(*order)
    local = parted.withColumn("_ln", F.row_number().over(w))
    for name in running:
        local = local.withColumn(
            f"_ls_{name}", F.sum(f"_v_{name}").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    stats = parted.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_cnt"),
        *[F.coalesce(F.sum(f"_v_{name}"), F.lit(0)).alias(f"_tot_{name}") for name in running])
    # One row per range: the offsets are a prefix sum over a tiny table.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        "_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_tot_{name}").over(before), F.lit(0)).alias(f"_offs_{name}")
          for name in running])
    out = local.join(F.broadcast(offsets), "_pid")
    out = out.withColumn(index_col, (F.col("_ln") + F.col("_off")).cast("int"))
    for name in running:
        out = out.withColumn(name, F.col(f"_ls_{name}") + F.col(f"_offs_{name}"))
    drop = ["_pid", "_ln", "_off"] + [f"{p}_{n}" for n in running
                                       for p in ("_v", "_ls", "_offs")]
    return out.drop(*drop)


def top_k(df: DataFrame, order: list[Column], k: int, index_col: str) -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k.  Spark runs the
    limit as a per-partition top-k followed by a merge of k rows each."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(index_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
