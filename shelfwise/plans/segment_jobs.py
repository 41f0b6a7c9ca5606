"""SKU segmentation jobs and the wide per-SKU overview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import accuracy, segment
from shelfwise.plans.backtest_jobs import Backtest
from shelfwise.plans.context import Datasets


def _profile(d: Datasets) -> DataFrame:
    return segment.profile_from_rollup(d.rollup, d.skus, d.t.calendar_events)


def sku_demand_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per master SKU demand profile."""
    return _profile(Datasets(spark, tables_dir))


def sku_segmentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movement class, ABC class and velocity rank of every SKU."""
    return segment.sku_segmentation(_profile(Datasets(spark, tables_dir)))


def velocity_top20(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty fastest-selling SKUs."""
    return segment.velocity_top(sku_segmentation(spark, tables_dir))


def segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKU counts per movement class; counts and revenue per ABC class."""
    return segment.segment_summary(sku_segmentation(spark, tables_dir))


def sku_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per planned SKU: plan, classes, error, stockout score,
    supplier."""
    d = Datasets(spark, tables_dir)
    seg = segment.sku_segmentation(_profile(d)).select("sku_id", "movement_class", "abc_class")
    grades = accuracy.accuracy_grades(accuracy.latest_per_sku(d.latest_run)).select("sku_id", "mape")
    scores = Backtest(d).scores().select("sku_id", "stockout_score")
    return (d.plan.select("sku_id", "product_name", "final_reorder_qty", "weeks_of_stock", "flags")
            .join(seg, "sku_id", "left").join(grades, "sku_id", "left")
            .join(scores, "sku_id", "left")
            .join(d.skus.select("sku_id", "supplier_name"), "sku_id", "left"))
