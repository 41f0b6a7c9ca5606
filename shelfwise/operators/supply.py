"""Supplier lead times and batch expiry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.ranking import top_k

DEFAULT_NETWORK_LEAD = 7.0
DEFAULT_NETWORK_P80 = 9.0
FESTIVE_LEAD_FACTOR = 1.3
CRITICAL_DAYS = 14
WARNING_DAYS = 30


def deliveries(log: DataFrame, skus: DataFrame) -> DataFrame:
    """Completed deliveries of known SKUs with their lead time in days."""
    return (log.where(F.col("order_placed_date").isNotNull()
                      & F.col("actual_receipt_date").isNotNull())
            .join(skus.select("sku_id"), "sku_id", "left_semi")
            .withColumn("days", F.datediff("actual_receipt_date", "order_placed_date")))


def sku_lead_times(log: DataFrame, skus: DataFrame) -> DataFrame:
    per = deliveries(log, skus).groupBy("sku_id").agg(
        F.bround(F.avg("days"), 1).alias("lead_time"),
        F.bround(F.percentile("days", 0.8), 1).alias("p80_lead_time"),
        F.min("days").alias("min_lt"), F.max("days").alias("max_lt"),
        F.count(F.lit(1)).alias("records"))
    return (per.join(skus.select("sku_id", "brand", F.col("moq_from_supplier").alias("moq")), "sku_id")
            .select("sku_id", "brand", "moq", "lead_time", "p80_lead_time", "min_lt", "max_lt",
                    "records"))


def network_lead_time(log: DataFrame, skus: DataFrame) -> DataFrame:
    agg = deliveries(log, skus).agg(
        F.avg("days").alias("a"), F.percentile("days", 0.8).alias("p"),
        F.count(F.lit(1)).alias("deliveries"))
    avg = F.bround(F.coalesce("a", F.lit(DEFAULT_NETWORK_LEAD)), 1)
    p80 = F.bround(F.coalesce("p", F.lit(DEFAULT_NETWORK_P80)), 1)
    return agg.select(avg.alias("avg_lead_time"), p80.alias("p80_lead_time"),
                      F.bround(p80 * FESTIVE_LEAD_FACTOR, 1).alias("festive_lead_time"),
                      "deliveries")


def _spread(c):
    return F.when(c > 5, "Volatile").when(c > 2, "Moderate").otherwise("Tight")


def supplier_scorecard(lead_times: DataFrame) -> DataFrame:
    agg = lead_times.groupBy("brand").agg(
        F.count(F.lit(1)).alias("sku_count"),
        F.bround(F.avg("lead_time"), 1).alias("avg_lt"),
        F.bround(F.min("lead_time"), 0).cast("int").alias("min_lt"),
        F.bround(F.max("lead_time"), 0).cast("int").alias("max_lt"),
        F.bround(F.avg("moq"), 0).cast("int").alias("avg_moq"))
    a = F.col("avg_lt")
    rating = (F.when(a <= 3, "Excellent").when(a <= 5, "Good").when(a <= 7, "Average")
              .otherwise("Slow"))
    return agg.select("brand", "sku_count", "avg_lt", "min_lt", "max_lt", "avg_moq",
                      rating.alias("rating"), _spread(F.col("max_lt") - F.col("min_lt")).alias("spread"))


def supplier_volatility(log: DataFrame, skus: DataFrame) -> DataFrame:
    d = deliveries(log, skus).join(skus.select("sku_id", "brand"), "sku_id")
    agg = d.groupBy("brand").agg(
        F.avg("days").alias("mean_days"), F.min("days").alias("min_days"),
        F.max("days").alias("max_days"), F.count(F.lit(1)).alias("deliveries"))
    return agg.withColumn("volatility", _spread(F.col("max_days") - F.col("min_days")))


def batch_expiry_status(batches: DataFrame, skus: DataFrame, as_of) -> DataFrame:
    """Every stocked batch with days to expiry and status as of ``as_of``."""
    b = (batches.where(F.col("expiry_date").isNotNull()).dropDuplicates()
         .join(skus.select("sku_id", "product_name", "category"), "sku_id"))
    days = F.datediff("expiry_date", F.lit(as_of))
    status = (F.when(days < 0, "expired").when(days < CRITICAL_DAYS, "critical")
              .when(days < WARNING_DAYS, "warning").otherwise("ok"))
    return b.select("sku_id", "batch_no", "product_name", "category",
                    F.col("qty_received").alias("qty"), "expiry_date", "receipt_date",
                    days.alias("days_to_expiry"), status.alias("status"))


def batch_expiry_summary(status: DataFrame) -> DataFrame:
    s = F.col("status")
    return status.groupBy("category").agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_if(s.isin("critical", "expired")).alias("critical"),
        F.count_if(s == "expired").alias("expired"),
        F.count_if(s == "warning").alias("warning"),
        F.count_if(s == "ok").alias("ok"),
        F.avg("days_to_expiry").alias("mean_days"))


def critical_batches(status: DataFrame, k: int = 8) -> DataFrame:
    crit = status.where(F.col("status").isin("expired", "critical"))
    top = top_k(crit, [F.col("days_to_expiry"), F.col("sku_id"), F.col("batch_no"),
                       F.col("receipt_date")], k, "position")
    return top.select("position", "sku_id", "batch_no", "expiry_date", "days_to_expiry", "status")


def unexpired_stock(batches: DataFrame, skus: DataFrame, as_of) -> DataFrame:
    per = (batches.dropDuplicates().where(F.col("expiry_date") > F.lit(as_of))
           .groupBy("sku_id").agg(F.sum(F.coalesce("qty_received", F.lit(0))).alias("q")))
    return (skus.select("sku_id").join(per, "sku_id", "left")
            .select("sku_id", F.coalesce("q", F.lit(0)).cast("long").alias("qty")))
