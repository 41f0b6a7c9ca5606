"""Reorder-planning jobs: masters, stock, the plan and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import masters, reports
from shelfwise.plans.context import Datasets


def sku_master_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKU master with default shelf life, MOQ and lead time filled in."""
    return Datasets(spark, tables_dir).skus_loaded


def inventory_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock snapshot of known SKUs, absent in-transit and committed as 0."""
    return Datasets(spark, tables_dir).inventory


def outlet_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlet master in the weekly steps' schema."""
    return masters.export_outlets(Datasets(spark, tables_dir).outlets)


def planning_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planning date and festive flag of the coming weeks."""
    return Datasets(spark, tables_dir).context


def usable_batch_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch stock still sellable after the lead time, and earliest expiry."""
    return Datasets(spark, tables_dir).usable


def available_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock available for planning per SKU."""
    return Datasets(spark, tables_dir).available.select("sku_id", "available")


def stockout_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each SKU's stock runs out under its forecast."""
    return Datasets(spark, tables_dir).plan_full.select(
        "sku_id", "available", F.col("f_total").alias("forecast_6w"), "stockout_week",
        "days_of_stock", "weeks_of_stock", "weeks_to_sell", "daily_velocity", "stockout_date")


def demand_over_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast demand over the lead time, and the shelf-life order cap."""
    return Datasets(spark, tables_dir).plan_full.select("sku_id", "lt_demand", "shelf_life_max")


def safety_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Safety stock from forecast error and the festive season."""
    return Datasets(spark, tables_dir).plan_full.select(
        "sku_id", "mape", "safety_weeks", "safety_stock")


def reorder_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order quantity and risk flags per SKU."""
    return Datasets(spark, tables_dir).plan_full.select(
        "sku_id", "raw_reorder_qty", "final_reorder_qty", "flags")


def reorder_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly reorder plan, checked against the shelf-life cap."""
    return Datasets(spark, tables_dir).plan


def executive_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary of the weekly plan."""
    d = Datasets(spark, tables_dir)
    return reports.executive_summary(d.plan_full, d.context)


def urgent_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten stockout-risk SKUs with the least cover."""
    return reports.urgent_orders(Datasets(spark, tables_dir).plan)


def overstock_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overstocked SKUs with excess units and trapped capital."""
    return reports.overstock_alerts(Datasets(spark, tables_dir).plan)


def expiry_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs whose earliest batch expires before the stock sells."""
    return reports.expiry_alerts(Datasets(spark, tables_dir).plan)


def reorder_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All SKUs to reorder, marking the five largest orders."""
    return reports.reorder_list(Datasets(spark, tables_dir).plan)


def dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline numbers for the planner's overview."""
    return reports.dashboard_kpis(Datasets(spark, tables_dir).plan)


def weekly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nested weekly report document (one row)."""
    d = Datasets(spark, tables_dir)
    return reports.weekly_report(d.plan, d.context)
