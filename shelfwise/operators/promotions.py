"""What promotions did to the sales of the SKUs they listed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.calendar import promo_listings

# Promotion-free weeks before a promotion that its sales are compared with.
BASELINE_WEEKS = 8


def promotion_uplift(weekly: DataFrame, promos: DataFrame) -> DataFrame:
    """Measured beside planned uplift, one row per promotion and SKU with sales weeks in it.

    ``weekly`` holds ``sku_id, week_start_date, units`` with zero weeks included.
    The baseline is the mean of the last weeks before the promotion in which no
    promotion covers the SKU; without such weeks, or with a baseline of 0, there is
    no measured uplift.  A group holds one SKU's weeks, so it is bounded by the calendar.
    """
    listed = promo_listings(promos).drop("promo_name").dropDuplicates()
    week = F.col("week_start_date")
    inside = week.between(F.col("start_date"), F.col("end_date"))
    promoted = (weekly.join(listed, "sku_id").where(inside)
                .select("sku_id", "week_start_date").distinct().withColumn("promoted", F.lit(True)))
    weeks = weekly.join(promoted, ["sku_id", "week_start_date"], "left")
    before = (week < F.col("start_date")) & F.col("promoted").isNull()
    per = (weeks.join(listed, "sku_id")
           .groupBy("promo_id", "sku_id", "start_date", "end_date", "uplift_pct")
           .agg(F.count_if(inside).cast("int").alias("promo_weeks"),
                F.avg(F.when(inside, F.col("units"))).alias("promo_avg"),
                F.sort_array(F.collect_list(F.when(before, F.struct("week_start_date", "units"))), asc=False)
                .alias("_free"))
           .where(F.col("promo_weeks") > 0))
    recent = F.slice("_free", 1, BASELINE_WEEKS).getField("units")
    total = F.aggregate(recent, F.lit(0).cast("long"), lambda a, x: a + x)
    base = F.col("baseline_avg")
    return (per.withColumn("baseline_avg", F.when(F.size("_free") > 0, total / F.size(recent)))
            .select("promo_id", "sku_id", "promo_weeks", "promo_avg", "baseline_avg",
                    F.when(base > 0, (F.col("promo_avg") / base - 1) * 100).alias("actual_uplift_pct"),
                    F.col("uplift_pct").alias("planned_uplift_pct"),
                    ((F.col("promo_avg") - base) * F.col("promo_weeks")).alias("extra_units")))
