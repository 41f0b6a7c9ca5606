"""Forecast-accuracy jobs over published forecasts and current sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import accuracy
from shelfwise.plans.context import Datasets
from shelfwise.sources.stored_tables import StoredTable, maintained
from shelfwise.streaming.jobs import LOG_SCHEMA


def _per_sku(d: Datasets) -> DataFrame:
    return accuracy.latest_per_sku(d.latest_run)


def _log(spark: SparkSession, store_dir: str | None) -> StoredTable:
    return maintained(spark, store_dir, "accuracy_log", LOG_SCHEMA, "week_start_date")


def weekly_actuals_log(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Monday job: append the last closed forecast week's error per known SKU
    to the accuracy log; returns the rows added, none when run again."""
    d = Datasets(spark, tables_dir)
    last, = d.sales_log.agg(F.max("week_start_date")).first()
    week, = d.t.forecast_runs.where(F.col("week_start_date") <= F.lit(last)).agg(F.max("week_start_date")).first()
    # Only the logged week's loads are resolved, not the whole history.
    days = (last - week).days if week else 0
    rows = accuracy.accuracy_log(d.t.forecast_runs, d.sales_since(days), d.skus, weeks="last")
    return _log(spark, store_dir).append_new(rows, ["sku_id", "week_start_date"])


def accuracy_log_backfill(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Rebuild the accuracy log for every past week a published forecast covered."""
    return _log(spark, store_dir).replace(_all_weeks(Datasets(spark, tables_dir)))


def _all_weeks(d: Datasets) -> DataFrame:
    return accuracy.accuracy_log(d.t.forecast_runs, d.current_sales, d.skus, weeks="all")


def rolling_mape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each SKU's error over its latest four logged weeks."""
    return accuracy.rolling_mape(_all_weeks(Datasets(spark, tables_dir))).drop("mean4")


def retrain_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall recent error, retrain decision and grade."""
    d = Datasets(spark, tables_dir)
    rolling = accuracy.rolling_mape(_all_weeks(d))
    return accuracy.retrain_status(rolling, accuracy.accuracy_summary(_per_sku(d)))


def forecast_accuracy_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade of each SKU's latest published forecast."""
    return accuracy.accuracy_grades(_per_sku(Datasets(spark, tables_dir)))


def forecast_accuracy_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall error of the latest forecast and SKUs per model."""
    return accuracy.accuracy_summary(_per_sku(Datasets(spark, tables_dir)))


def mape_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean error of the latest forecast per category."""
    d = Datasets(spark, tables_dir)
    return accuracy.mape_by_category(_per_sku(d), d.skus)


def mape_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs per error band of the latest forecast, empty bands included."""
    return accuracy.mape_histogram(_per_sku(Datasets(spark, tables_dir)))


def best_worst_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five most and five least accurate SKUs."""
    return accuracy.best_worst(_per_sku(Datasets(spark, tables_dir)))


def forecast_horizon_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast units per future week over all SKUs."""
    return accuracy.horizon_totals(Datasets(spark, tables_dir).latest_run)


def actual_vs_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-SKU timeline of actual weeks followed by the latest forecast."""
    d = Datasets(spark, tables_dir)
    return accuracy.actual_vs_forecast(d.current_sales, d.latest_run)
