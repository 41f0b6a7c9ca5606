"""Reorder planning: from the latest published forecast to order quantities.

Every step works at SKU grain.  A SKU's six forecast weeks travel as one
small array column (``fcast``), so cumulative sums, "first week whose running
total exceeds stock" and "demand over n days" are array expressions inside
one projection instead of week-by-week loops or extra shuffles.  The
planning date and festive flag form a one-row context that is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import flag_list

HORIZON_WEEKS = 6
FESTIVE_BEFORE_DAYS = 10
FESTIVE_AFTER_DAYS = 31
OVERSTOCK_WEEKS = 18


def latest_run(forecast_runs: DataFrame) -> DataFrame:
    """Rows of the latest ``run_date``, exact copies counted once."""
    last = forecast_runs.agg(F.max("run_date")).scalar()
    return forecast_runs.where(F.col("run_date") == last).dropDuplicates()


def forecast_vectors(latest: DataFrame) -> DataFrame:
    """Per SKU: ``fcast`` (weekly forecasts in week order, bigint),
    ``f_total`` (their sum) and ``mape`` (the run's holdout error)."""
    per_sku = latest.groupBy("sku_id").agg(
        F.sort_array(F.collect_list(F.struct("week_start_date", "forecasted_units"))).alias("wk"),
        F.max("mape_score").alias("mape"))
    f = F.transform("wk", lambda x: x["forecasted_units"].cast("long"))
    return per_sku.select("sku_id", f.alias("fcast"), "mape").withColumn(
        "f_total", F.aggregate("fcast", F.lit(0).cast("long"), lambda a, x: a + x))


def planning_context(latest: DataFrame, calendar: DataFrame,
                     before: int = FESTIVE_BEFORE_DAYS, after: int = FESTIVE_AFTER_DAYS) -> DataFrame:
    """One row: ``today`` (first week of the latest run), the number of
    calendar events within [today - before, today + after], ``is_festive``."""
    today = latest.agg(F.min("week_start_date").alias("today"))
    events = (today.crossJoin(calendar.select("event_date"))
              .where(F.col("event_date").between(F.date_sub("today", before),
                                                 F.date_add("today", after)))
              .groupBy("today").agg(F.count(F.lit(1)).alias("n")))
    return (today.join(events, "today", "left")
            .select("today", F.coalesce("n", F.lit(0)).cast("long").alias("events_in_window"),
                    (F.coalesce("n", F.lit(0)) > 0).alias("is_festive")))


def usable_batch_stock(batches: DataFrame, skus_loaded: DataFrame, context: DataFrame) -> DataFrame:
    """Per SKU with batch rows: stock still sellable after the lead time
    (expiry after today + lead) and the earliest expiry on or after today."""
    lead = F.coalesce(F.col("supplier_lead_time_days"), F.lit(7))
    b = (batches.dropDuplicates()
         .join(skus_loaded.select("sku_id", "supplier_lead_time_days"), "sku_id", "left")
         .crossJoin(F.broadcast(context.select("today"))))
    exp = F.col("expiry_date")
    return b.groupBy("sku_id").agg(
        F.sum(F.when(exp > F.date_add("today", lead), F.coalesce("qty_received", F.lit(0)))
              .otherwise(0)).cast("long").alias("usable_qty"),
        F.min(F.when(exp >= F.col("today"), exp)).alias("earliest_expiry"))


def available_stock(inventory: DataFrame, usable: DataFrame) -> DataFrame:
    """max(0, usable batch stock (else warehouse) + in transit - committed)."""
    base = F.coalesce(F.col("usable_qty"), F.col("warehouse_stock").cast("long"))
    return (inventory.join(usable, "sku_id", "left")
            .select("sku_id",
                    F.greatest(F.lit(0).cast("long"),
                               base + F.col("in_transit_qty") - F.col("committed_qty"))
                    .alias("available"),
                    "usable_qty", "earliest_expiry"))


def _cumulative(f: Column) -> Column:
    return F.transform(f, lambda x, i: F.aggregate(F.slice(f, 1, i + 1), F.lit(0).cast("long"),
                                                    lambda a, y: a + y))


def _first_index(arr: Column, pred) -> Column:
    """1-based index of the first element satisfying ``pred``; null if none."""
    return F.nullif(F.array_position(F.transform(arr, pred), True), F.lit(0)).cast("int")


def demand_over_days(f: Column, total: Column, days: Column) -> Column:
    """Forecast demand over ``days``: whole weeks plus a pro-rata part week;
    beyond the horizon it extends at the last week's daily rate."""
    w = F.floor(days / 7).cast("int")
    p = days % 7
    last = F.element_at(f, -1)
    whole = F.aggregate(F.slice(f, 1, F.greatest(w, F.lit(0))), F.lit(0).cast("long"),
                        lambda a, y: a + y)
    part = F.try_element_at(f, w + 1) * p / 7
    return (F.when(days <= 0, F.lit(0.0))
            .when(w >= HORIZON_WEEKS, total + last / 7 * (days - 7 * HORIZON_WEEKS))
            .otherwise(whole + part))


def plan_base(vectors: DataFrame, available: DataFrame, skus_loaded: DataFrame,
              context: DataFrame) -> DataFrame:
    """Plan SKUs (latest run, with stock and master rows) with everything the
    projection, demand, safety-stock and order steps need."""
    moq = F.col("moq_from_supplier")
    return (vectors
            .join(available, "sku_id")
            .join(skus_loaded.select("sku_id", "product_name", "category", "unit_price",
                                     "cost_price", "shelf_life_days", "supplier_lead_time_days",
                                     F.when(moq <= 0, 1).otherwise(moq).alias("moq")), "sku_id")
            .crossJoin(F.broadcast(context.select("today", "is_festive"))))


def stockout_projection(base: DataFrame) -> DataFrame:
    """When stock runs out under the forecast and how long it lasts."""
    cum = _cumulative(F.col("fcast"))
    avail = F.col("available")
    last = F.element_at("fcast", -1)
    rate = F.when(last > 0, last / 7).otherwise(F.lit(0.1))
    out = base.select(
        "*",
        _first_index(cum, lambda c: c > avail).alias("stockout_week"),
        F.coalesce(_first_index(cum, lambda c: c >= avail), F.lit(HORIZON_WEEKS))
        .cast("int").alias("weeks_to_sell"))
    days = (F.when(F.col("stockout_week").isNotNull(), (F.col("stockout_week") * 7).cast("double"))
            .otherwise(42 + (avail - F.col("f_total")) / F.greatest(rate, F.lit(0.1))))
    return out.select(
        "*", days.alias("days_of_stock"),
        F.bround(days / 7, 1).alias("weeks_of_stock"),
        F.bround(F.col("f_total") / 42, 2).alias("daily_velocity"),
        F.date_add("today", F.col("stockout_week") * 7).alias("stockout_date"))


def add_demand_and_safety(proj: DataFrame) -> DataFrame:
    """Lead-time demand, shelf-life cap and safety stock."""
    f, total = F.col("fcast"), F.col("f_total")
    lt = F.floor(demand_over_days(f, total, F.col("supplier_lead_time_days"))).cast("long")
    shelf = F.greatest(F.floor(demand_over_days(f, total, F.col("shelf_life_days"))).cast("long"),
                       F.col("moq").cast("long"))
    mape = F.col("mape")
    weeks = (F.when(mape.isNull(), 1.5).when(mape < 10, 0.5).when(mape <= 20, 1.0).otherwise(2.0)
             * F.when(F.col("is_festive"), 1.5).otherwise(1.0))
    return proj.select("*", lt.alias("lt_demand"), shelf.alias("shelf_life_max"),
                       weeks.alias("safety_weeks")).withColumn(
        "safety_stock", F.floor(F.col("f_total") / 6 * F.col("safety_weeks")).cast("long"))


def add_order_quantity(plan: DataFrame) -> DataFrame:
    """Raw need, MOQ rounding, shelf-life cap and risk flags."""
    total, avail, moq = F.col("f_total"), F.col("available"), F.col("moq").cast("long")
    raw = F.greatest(F.lit(0).cast("long"),
                     total + F.col("safety_stock") + F.col("lt_demand") - avail)
    dead = total == 0
    over = F.col("weeks_of_stock") > OVERSTOCK_WEEKS
    up = F.ceil(F.col("raw_reorder_qty") / moq).cast("long") * moq
    cap = F.floor(F.col("shelf_life_max") / moq).cast("long") * moq
    final = (F.when(dead | over | (F.col("raw_reorder_qty") == 0), F.lit(0).cast("long"))
             .when(up > F.col("shelf_life_max"), cap).otherwise(up))
    lead_weeks = F.ceil(F.col("supplier_lead_time_days") / 7)
    risk = (F.when(dead, "DEAD_STOCK").when(over, "OVERSTOCK_RISK")
            .when(F.col("stockout_week") <= lead_weeks + 2, "STOCKOUT_RISK"))
    expiry_soon = (F.col("earliest_expiry").isNotNull() & (avail > 0)
                   & (F.datediff("earliest_expiry", "today") < 7 * F.col("weeks_to_sell")))
    fq = F.col("final_reorder_qty")
    flags = flag_list(
        (risk == "DEAD_STOCK", "DEAD_STOCK"), (risk == "OVERSTOCK_RISK", "OVERSTOCK_RISK"),
        (risk == "STOCKOUT_RISK", "STOCKOUT_RISK"),
        (expiry_soon, "EXPIRY_ALERT"),
        ((fq > 0) & (fq >= 0.9 * F.col("shelf_life_max")), "SHELF_LIFE_CONSTRAINED"),
        (F.col("shelf_life_days") < 90, "PERISHABLE"))
    out = plan.withColumn("raw_reorder_qty", raw).withColumn("final_reorder_qty", final)
    return out.withColumn("_flags", flags).withColumn(
        "flags", F.when(F.size("_flags") == 0, F.array(F.lit("OK"))).otherwise(F.col("_flags"))
    ).drop("_flags")


def whole(c: Column) -> Column:
    """Round half to even to whole units."""
    return F.bround(c, 0).cast("long")


def add_money(plan: DataFrame) -> DataFrame:
    """Order value, revenue at risk and overstock value, whole units."""
    total = F.col("f_total")
    at_risk = F.array_contains("flags", "STOCKOUT_RISK")
    over = F.col("weeks_of_stock") > OVERSTOCK_WEEKS
    excess = F.greatest(F.lit(0).cast("long"), F.col("available") - total)
    return plan.select(
        "*",
        whole(F.col("final_reorder_qty") * F.col("cost_price")).alias("order_value"),
        F.when(at_risk, whole(total * F.col("unit_price"))).otherwise(F.lit(0).cast("long"))
        .alias("revenue_at_risk"),
        F.when(over, whole(excess * F.col("cost_price"))).otherwise(F.lit(0).cast("long"))
        .alias("overstock_value"),
        F.date_add("today", F.col("supplier_lead_time_days")).alias("delivery_date"),
        F.datediff("earliest_expiry", "today").alias("days_to_expiry"))


PLAN_COLUMNS = ["sku_id", "product_name", "category", "available", "forecast_6w",
                "weeks_of_stock", "safety_stock", "lt_demand", "shelf_life_max",
                "final_reorder_qty", "order_value", "revenue_at_risk", "overstock_value",
                "delivery_date", "stockout_date", "earliest_expiry", "days_to_expiry",
                "mape_pct", "flags"]


def reorder_plan(vectors: DataFrame, available: DataFrame, skus_loaded: DataFrame,
                 context: DataFrame) -> DataFrame:
    """The full working plan: every intermediate column, one row per SKU."""
    base = plan_base(vectors, available, skus_loaded, context)
    plan = add_money(add_order_quantity(add_demand_and_safety(stockout_projection(base))))
    return plan.withColumn("forecast_6w", F.col("f_total")).withColumn("mape_pct", F.col("mape"))


def assert_within_shelf_cap(plan: DataFrame) -> DataFrame:
    """Fail the job if an order exceeds its shelf-life cap (checked per row
    on the executors, no collect)."""
    ok = (F.col("final_reorder_qty") <= F.col("shelf_life_max")) | (F.col("final_reorder_qty") == 0)
    # A filter on the assertion keeps it in the plan (a dropped column would be pruned).
    return plan.where(F.assert_true(ok, F.lit("order exceeds the shelf-life cap")).isNull())
