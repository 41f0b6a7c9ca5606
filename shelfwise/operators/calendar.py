"""Festive and promotion calendars mapped onto sales weeks.

Calendars are small dimension tables (a few rows per event or promotion);
weeks are bounded by the calendar span.  Range matches against them are
written as joins on a date predicate with the bounded side broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import impact_score, split_list


def festive_week_map(calendar: DataFrame, weeks: DataFrame, days: int = 3) -> DataFrame:
    """Map each event to the earliest week starting within ``days`` of it.

    One row per week that some event maps to; the event and its impact score
    come from the mapped event with the largest ``row_no`` (the last row of
    the calendar file wins).
    """
    w = weeks.select(F.col("week_start_date").alias("wk"))
    matched = (calendar.alias("c")
               .join(F.broadcast(w),
                     F.abs(F.datediff(F.col("wk"), F.col("c.event_date"))) <= days)
               .groupBy("c.row_no", "c.event", "c.demand_impact")
               .agg(F.min("wk").alias("week_start_date")))
    return (matched
            .groupBy("week_start_date")
            .agg(F.max_by(F.struct("event", "demand_impact"), "row_no").alias("e"))
            .select("week_start_date",
                    F.col("e.event").alias("event"),
                    impact_score(F.col("e.demand_impact")).cast("int").alias("impact_score")))


def promo_weeks(promos: DataFrame, weeks: DataFrame) -> DataFrame:
    """Weeks starting inside any promotion (ends inclusive, any SKU)."""
    w = weeks.select("week_start_date").distinct()
    p = promos.select("start_date", "end_date").where(F.col("start_date") <= F.col("end_date"))
    return (F.broadcast(w)
            .join(p, (F.col("week_start_date") >= F.col("start_date"))
                  & (F.col("week_start_date") <= F.col("end_date")), "left_semi")
            .select("week_start_date"))


def promo_listings(promos: DataFrame) -> DataFrame:
    """One row per (promotion, listed SKU): ids split on commas and trimmed."""
    return (promos
            .where(F.col("sku_ids").isNotNull())
            .select("promo_id", "promo_name", "start_date", "end_date", "uplift_pct",
                    F.explode(F.array_distinct(split_list("sku_ids"))).alias("sku_id")))


def weeks_with_impact(calendar: DataFrame, weeks: DataFrame, days: int = 3) -> DataFrame:
    """Per week: ``is_festive`` (an event within ``days``) and the impact
    score of the matching event with the largest ``row_no`` (0 without)."""
    w = weeks.select("week_start_date").distinct()
    hits = (w.join(F.broadcast(calendar.select("row_no", "event_date", "demand_impact")),
                   F.abs(F.datediff(F.col("week_start_date"), F.col("event_date"))) <= days)
            .groupBy("week_start_date")
            .agg(F.max_by("demand_impact", "row_no").alias("impact"),
                 F.count(F.lit(1)).alias("n")))
    return (w.join(hits, "week_start_date", "left")
            .select("week_start_date",
                    F.when(F.col("n") > 0, 1).otherwise(0).alias("is_festive"),
                    F.when(F.col("n") > 0, impact_score("impact")).otherwise(0)
                    .cast("int").alias("impact_score")))
