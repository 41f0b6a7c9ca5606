"""Outlet analytics: run rates, leaderboards, channel and network rollups,
silent outlets and reporting coverage.

Sales are reduced to (outlet, week) or (outlet) grain with partial
aggregation before any join with the outlet master, and prices come from a
SKU-level join, so no step touches more than one row per sales row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.ranking import top_k
from shelfwise.operators.sales import units

RECENT_DAYS = 56
RECENT_WEEKS_DIVISOR = 8


def _recent(current: DataFrame):
    """Condition for the last eight weeks (on or after the latest - 56 days)."""
    last = current.agg(F.max("week_start_date")).scalar()
    return F.col("week_start_date") >= F.date_sub(last, RECENT_DAYS), last


def outlet_run_rate(current: DataFrame, outlets: DataFrame) -> DataFrame:
    recent, _ = _recent(current)
    per = (current.where(recent).groupBy("outlet_id")
           .agg(F.sum(units()).alias("u")))
    return (outlets.select("outlet_id").join(per, "outlet_id", "left")
            .select("outlet_id",
                    F.floor(F.coalesce("u", F.lit(0)) / RECENT_WEEKS_DIVISOR).cast("long")
                    .alias("weekly_units")))


def sales_revenue(current: DataFrame, skus: DataFrame) -> DataFrame:
    """Current sales with revenue = units x unit price (0 without a price)."""
    price = skus.select("sku_id", "unit_price")
    rev = F.coalesce(units() * F.col("unit_price"), F.lit(0).cast("decimal(22,2)"))
    return current.join(price, "sku_id", "left").withColumn("revenue", rev)


def outlet_leaderboard(current: DataFrame, skus: DataFrame, k: int = 10) -> DataFrame:
    recent, last = _recent(current)
    rev = sales_revenue(current, skus)
    per = rev.groupBy("outlet_id").agg(
        F.sum(F.when(F.col("week_start_date") == last, F.col("revenue")).otherwise(0))
        .cast("double").alias("last_week"),
        F.sum(F.when(recent, F.col("revenue")).otherwise(0)).cast("double").alias("last_8w"))
    boards = [
        ("top_last_week", "last_week", True),
        ("bottom_last_week", "last_week", False),
        ("top_8w", "last_8w", True),
    ]
    out = None
    for board, col, desc in boards:
        order = [F.col(col).desc() if desc else F.col(col).asc(), F.col("outlet_id")]
        b = top_k(per, order, k, "rank").select(
            F.lit(board).alias("board"), "rank", "outlet_id", F.col(col).alias("revenue"))
        out = b if out is None else out.unionByName(b)
    return out


def channel_rollup(current: DataFrame, skus: DataFrame, outlets: DataFrame) -> DataFrame:
    recent, _ = _recent(current)
    rev = sales_revenue(current.where(recent), skus)
    ch = outlets.select("outlet_id", "channel").where(F.col("channel").isNotNull())
    per = (rev.groupBy("outlet_id").agg(F.sum("revenue").alias("r"))
           .join(ch, "outlet_id")
           .groupBy("channel").agg(F.sum("r").cast("double").alias("revenue")))
    counts = outlets.groupBy("channel").agg(F.count(F.lit(1)).alias("outlet_count"))
    return (per.join(counts, "channel", "left")
            .select("channel", "revenue", F.coalesce("outlet_count", F.lit(0)).alias("outlet_count"),
                    F.floor(F.col("revenue") / F.greatest(F.coalesce("outlet_count", F.lit(0)),
                                                          F.lit(1))).cast("long")
                    .alias("revenue_per_outlet")))


def outlet_network_summary(outlets: DataFrame) -> DataFrame:
    total = outlets.agg(F.count(F.lit(1))).scalar()

    def dim(name: str, col) -> DataFrame:
        return outlets.groupBy(col.alias("value")).agg(F.count(F.lit(1)).alias("outlets")) \
            .withColumn("dimension", F.lit(name))

    rows = (dim("city", F.col("city")).unionByName(dim("channel", F.col("channel")))
            .unionByName(outlets.agg(F.count(F.lit(1)).alias("outlets"))
                         .select(F.lit("all").alias("dimension"),
                                 F.lit(None).cast("string").alias("value"), "outlets")))
    return rows.select("dimension", "value", "outlets",
                       (F.col("outlets") * 100.0 / total).alias("share_pct"))


def _ranked_weeks(current: DataFrame) -> DataFrame:
    """Distinct weeks numbered from the latest (1) backwards; one row per
    week, so the global window is small."""
    weeks = current.select("week_start_date").distinct()
    return weeks.withColumn("_back", F.row_number().over(
        Window.orderBy(F.col("week_start_date").desc())))


def silent_outlets(current: DataFrame, outlets: DataFrame, lookback: int = 6, quiet: int = 2,
                   min_weeks: int = 3) -> DataFrame:
    weeks = _ranked_weeks(current)
    n_weeks = weeks.agg(F.count(F.lit(1))).scalar()
    recent = weeks.where(F.col("_back") <= lookback)
    sub = (current.where(units() > 0).select("outlet_id", "week_start_date").distinct()
           .join(F.broadcast(recent), "week_start_date")
           .groupBy("outlet_id").agg(
               F.count(F.lit(1)).cast("int").alias("weeks_in_last6"),
               F.count_if(F.col("_back") <= quiet).alias("_quiet")))
    return (outlets.select("outlet_id", "outlet_name", "city", "area")
            .join(sub, "outlet_id")
            .where((F.col("weeks_in_last6") >= min_weeks) & (F.col("_quiet") == 0)
                   & (F.lit(n_weeks) >= lookback))
            .select("outlet_id", "outlet_name", "city", "area", "weeks_in_last6"))


def outlet_coverage(current: DataFrame, outlets: DataFrame) -> DataFrame:
    n_weeks = current.select("week_start_date").distinct().agg(F.count(F.lit(1))).scalar()
    last = current.agg(F.max("week_start_date")).scalar()
    per = (current.groupBy("outlet_id").agg(
        F.count_distinct("week_start_date").alias("wp"),
        F.count_if(F.col("week_start_date") == last).alias("_last")))
    j = outlets.select("outlet_id").join(per, "outlet_id", "left")
    wp = F.coalesce("wp", F.lit(0))
    share = F.try_divide(wp.cast("double"), F.lit(n_weeks).cast("double"))
    share = F.coalesce(share, F.lit(0.0))
    bucket = (F.when(share >= 0.9, "active").when(share >= 0.5, "partial")
              .when(share >= 0.1, "low").when(share > 0, "rare").otherwise("never"))
    return j.select("outlet_id", wp.cast("int").alias("weeks_present"), share.alias("share"),
                    bucket.alias("bucket"),
                    (F.coalesce("_last", F.lit(0)) > 0).alias("reported_last_week"))
