"""Current sales: one row per (week, SKU, outlet) from a log of loads.

The sales history is a log: rows are repeated, restated by later loads and
loaded late.  ``latest_sales_rows`` resolves it to the current table.  The
result is hash-partitioned by (SKU, outlet), the grain at which the dense
grid and sell frequencies are built, so those steps reuse the partitioning
instead of shuffling sales again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALES_KEY = ["week_start_date", "sku_id", "outlet_id"]
SALES_COLUMNS = SALES_KEY + ["units_sold", "returns", "promotional_flag", "upload_id", "loaded_at"]


def latest_sales_rows(sales: DataFrame) -> DataFrame:
    """Keep, per (week, SKU, outlet), the row of the latest load.

    Ties on ``loaded_at`` go to the larger ``upload_id``, then the larger
    ``units_sold`` (null lowest).  Identical rows collapse.  The winner is
    picked with ``max(struct)``, a hash aggregate with map-side partial
    aggregation: no sort, and no group is ever collected.
    """
    best = F.max(F.struct(
        F.col("loaded_at"), F.col("upload_id"), F.col("units_sold"),
        F.col("returns"), F.col("promotional_flag"))).alias("best")
    return (sales
            .repartition("sku_id", "outlet_id")
            .groupBy(*SALES_KEY).agg(best)
            .select(*SALES_KEY,
                    F.col("best.units_sold").alias("units_sold"),
                    F.col("best.returns").alias("returns"),
                    F.col("best.promotional_flag").alias("promotional_flag"),
                    F.col("best.upload_id").alias("upload_id"),
                    F.col("best.loaded_at").alias("loaded_at")))


def known_before(sales: DataFrame, moment) -> DataFrame:
    """The loads that had arrived before ``moment`` (a date or time, UTC).

    Leave later loads out before picking the latest rows: a restatement that came
    afterwards would otherwise hide the figure that was known."""
    return sales.where(F.col("loaded_at") < F.lit(moment).cast("timestamp"))


def units(c: str = "units_sold"):
    """Units with null read as 0."""
    return F.coalesce(F.col(c), F.lit(0))


def sales_weeks(current: DataFrame) -> DataFrame:
    """Distinct weeks of current sales (one column, ``week_start_date``)."""
    return current.select("week_start_date").distinct()


def week_array(weeks: DataFrame, col: str = "week_start_date") -> DataFrame:
    """One row holding the sorted array of distinct weeks.

    Weeks are bounded by the calendar span of the data (52 a year), not by
    its volume, so this row is safe to broadcast to every task.
    """
    return weeks.agg(F.sort_array(F.collect_set(col)).alias("weeks"))


def zero_filled_weekly(current: DataFrame, key: str) -> DataFrame:
    """Units per (``key``, week) for every key seen and every week seen in
    current sales, 0 where nothing was sold.

    Sums are taken at (key, week) grain with partial aggregation, gathered
    into one small map per key (bounded by the number of weeks) and
    exploded against the broadcast week array, so the zero rows are never
    shuffled.
    """
    weeks = week_array(sales_weeks(current))
    sums = (current.groupBy(key, "week_start_date").agg(F.sum(units()).alias("u"))
            .groupBy(key).agg(F.map_from_entries(
                F.collect_list(F.struct("week_start_date", "u"))).alias("m")))
    return (sums.crossJoin(F.broadcast(weeks))
            .select(key, "m", F.explode("weeks").alias("week_start_date"))
            .select(key, "week_start_date",
                    F.coalesce(F.try_element_at("m", F.col("week_start_date")), F.lit(0))
                    .cast("long").alias("units")))
