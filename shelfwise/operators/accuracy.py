"""Forecast accuracy: the weekly actuals log and its rollups, and grades of
the latest published forecast.

All steps work at (SKU, week) or SKU grain.  Sales are first summed to
(SKU, week) with map-side partial aggregation, so a SKU that sells in every
outlet never becomes one huge group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.ranking import top_k
from shelfwise.operators.sales import units

ROLLING_ENTRIES = 4
PRIORITY_MAPE = 25.0
RETRAIN_MAPE = 15.0
RETRAIN_MAPE_NO_LOG = 20.0
LOW_CONFIDENCE_MAPE = 30.0
OUTLIER_MAPE = 900.0


def weekly_actuals(current: DataFrame) -> DataFrame:
    """Units per (SKU, week) of current sales, nulls as 0."""
    return current.groupBy("sku_id", "week_start_date").agg(
        F.sum(units()).cast("long").alias("actual_units"))


def forecast_per_week(forecast_runs: DataFrame) -> DataFrame:
    """Per (SKU, week): the forecast of the latest run that covered it."""
    return forecast_runs.groupBy("sku_id", "week_start_date").agg(
        F.max_by("forecasted_units", "run_date").cast("long").alias("forecasted_units"))


def accuracy_log(forecast_runs: DataFrame, current: DataFrame, skus: DataFrame,
                 weeks: str = "all", existing_log: DataFrame | None = None,
                 last_sales_week=None) -> DataFrame:
    """Forecast error per (known SKU, past forecast week).

    ``weeks="all"`` logs every forecast week not after the latest sales week;
    ``weeks="last"`` only the latest such week (the Monday job).  Pairs
    already in ``existing_log`` are skipped, so a rerun adds nothing.  Give
    ``last_sales_week`` if ``current`` holds only some weeks.
    """
    if last_sales_week is None:
        last_sales_week = current.agg(F.max("week_start_date")).scalar()
    fc = (forecast_per_week(forecast_runs)
          .where(F.col("week_start_date") <= last_sales_week)
          .join(skus.select("sku_id"), "sku_id", "left_semi"))
    if weeks == "last":
        target = (forecast_runs.where(F.col("week_start_date") <= last_sales_week)
                  .agg(F.max("week_start_date")).scalar())
        fc = fc.where(F.col("week_start_date") == target)
    if existing_log is not None:
        fc = fc.join(existing_log.select("sku_id", "week_start_date"),
                     ["sku_id", "week_start_date"], "left_anti")
    act = F.coalesce(F.col("actual_units"), F.lit(0).cast("long"))
    return (fc.join(weekly_actuals(current), ["sku_id", "week_start_date"], "left")
            .select("week_start_date", "sku_id", "forecasted_units", act.alias("actual_units"),
                    F.bround(F.abs(act - F.col("forecasted_units")) * 100.0
                             / F.greatest(act, F.lit(1)), 4).alias("mape_contribution")))


def rolling_mape(log: DataFrame, n: int = ROLLING_ENTRIES) -> DataFrame:
    """Mean error of each SKU's latest ``n`` weeks and whether to retrain."""
    w = Window.partitionBy("sku_id").orderBy(F.col("week_start_date").desc())
    ranked = log.withColumn("_rn", F.row_number().over(w))
    agg = ranked.groupBy("sku_id").agg(
        F.avg(F.when(F.col("_rn") <= n, F.col("mape_contribution"))).alias("mean4"),
        F.count(F.lit(1)).alias("entries"))
    return agg.select("sku_id", F.bround("mean4", 1).alias("rolling_mape"), "entries",
                      (F.col("mean4") > PRIORITY_MAPE).alias("priority_retrain"), "mean4")


def _grade(c):
    return (F.when(c < 10, "EXCELLENT").when(c < 15, "GOOD").when(c < 20, "FAIR")
            .otherwise("NEEDS ATTENTION"))


def _overview(c):
    return F.when(c < 15, "GOOD").when(c < 25, "OK").otherwise("POOR")


def retrain_status(rolling: DataFrame, summary: DataFrame) -> DataFrame:
    """Overall recent error, retrain decision and planner grades."""
    agg = rolling.agg(F.avg("mean4").alias("log_mape"), F.count(F.lit(1)).alias("n"),
                      F.count_if("priority_retrain").alias("priority_skus"))
    both = agg.crossJoin(summary.select(F.col("overall_mape").alias("holdout_mape")))
    has_log = F.col("n") > 0
    overall = F.when(has_log, F.col("log_mape")).otherwise(F.col("holdout_mape"))
    retrain = F.when(has_log, overall > RETRAIN_MAPE).otherwise(overall > RETRAIN_MAPE_NO_LOG)
    return both.select(overall.alias("overall_mape"), retrain.alias("retrain"),
                       _grade(overall).alias("grade"), _overview(overall).alias("overview"),
                       F.col("priority_skus").cast("long"))


def latest_per_sku(latest: DataFrame) -> DataFrame:
    """Per SKU of the latest run: its holdout error and model."""
    return latest.groupBy("sku_id").agg(F.max("mape_score").alias("mape"),
                                        F.max("model_used").alias("model_used"))


def accuracy_grades(per_sku: DataFrame) -> DataFrame:
    m = F.col("mape")
    conf = (F.when(m > LOW_CONFIDENCE_MAPE, "low_confidence").when(m > 15, "medium")
            .otherwise("high"))
    return per_sku.select("sku_id", "model_used", "mape", conf.alias("confidence"))


def accuracy_summary(per_sku: DataFrame) -> DataFrame:
    m = F.col("mape")
    return per_sku.agg(
        F.count(F.lit(1)).alias("sku_count"),
        F.count_if(~F.col("model_used").eqNullSafe("rolling_average")).alias("tree_model_count"),
        F.count_if(F.col("model_used") == "rolling_average").alias("rolling_average_count"),
        F.count_if(m > LOW_CONFIDENCE_MAPE).alias("low_confidence_count"),
        F.coalesce(F.bround(F.avg(F.when(m < OUTLIER_MAPE, m)), 2), F.lit(0.0))
        .alias("overall_mape"))


def mape_by_category(per_sku: DataFrame, skus: DataFrame) -> DataFrame:
    cat = F.coalesce(F.col("category"), F.lit("unknown"))
    return (per_sku.join(skus.select("sku_id", "category"), "sku_id", "left")
            .groupBy(cat.alias("category"))
            .agg(F.avg("mape").alias("mean_mape"), F.count(F.lit(1)).alias("sku_count")))


# Error bands of the accuracy histogram: label, order, upper bound (inclusive).
MAPE_BANDS = [("0-5", 1, 5.0), ("5-10", 2, 10.0), ("10-20", 3, 20.0), ("20-30", 4, 30.0),
              ("30+", 5, None)]


def mape_histogram(per_sku: DataFrame) -> DataFrame:
    m = F.col("mape")
    band = None
    for label, _, upper in MAPE_BANDS:
        cond = (m <= upper) if upper is not None else (m > MAPE_BANDS[-2][2])
        band = F.when(cond, label) if band is None else band.when(cond, label)
    counts = per_sku.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("n"))
    spark = per_sku.sparkSession
    bands = spark.createDataFrame([(b, o) for b, o, _ in MAPE_BANDS], "band string, band_order int")
    return (F.broadcast(bands).join(counts, "band", "left")
            .select("band", "band_order", F.coalesce("n", F.lit(0)).cast("long").alias("sku_count")))


def best_worst(per_sku: DataFrame, k: int = 5) -> DataFrame:
    best = top_k(per_sku, [F.col("mape").asc_nulls_last(), F.col("sku_id")], k, "rank")
    worst = top_k(per_sku, [F.col("mape").desc_nulls_last(), F.col("sku_id")], k, "rank")
    pick = ["side", "rank", "sku_id", "mape"]
    return (best.withColumn("side", F.lit("best")).select(*pick)
            .unionByName(worst.withColumn("side", F.lit("worst")).select(*pick)))


def horizon_totals(latest: DataFrame) -> DataFrame:
    return latest.groupBy("week_start_date").agg(
        F.sum("forecasted_units").cast("long").alias("total_units"),
        F.count_distinct("sku_id").alias("sku_count"))


def actual_vs_forecast(current: DataFrame, latest: DataFrame) -> DataFrame:
    """One timeline per sold SKU: actual weeks, then the latest forecast,
    joined by a forecast point at the last actual week."""
    from shelfwise.operators.sales import week_array
    weeks = week_array(current.select("week_start_date").distinct())
    per = (weekly_actuals(current).groupBy("sku_id").agg(
        F.map_from_entries(F.collect_list(F.struct("week_start_date", "actual_units"))).alias("m"),
        F.sum("actual_units").alias("total_sold")))
    actual = (per.crossJoin(F.broadcast(weeks))
              .select("sku_id", "total_sold", "m", F.explode("weeks").alias("week_start_date"),
                      F.element_at("weeks", -1).alias("last_week"))
              .select("sku_id", F.lit("actual").alias("series"), "week_start_date",
                      F.coalesce(F.try_element_at("m", F.col("week_start_date")), F.lit(0))
                      .cast("long").alias("units"), "total_sold",
                      (F.col("week_start_date") == F.col("last_week")).alias("_last")))
    bridge = (actual.where("_last")
              .select("sku_id", F.lit("forecast").alias("series"), "week_start_date", "units",
                      "total_sold"))
    fc = (latest.select("sku_id", "week_start_date", "forecasted_units")
          .join(per.select("sku_id", "total_sold"), "sku_id")
          .select("sku_id", F.lit("forecast").alias("series"), "week_start_date",
                  F.col("forecasted_units").cast("long").alias("units"), "total_sold"))
    return (actual.drop("_last").unionByName(bridge).unionByName(fc)
            .withColumn("total_sold", F.col("total_sold").cast("long")))
