"""Render result tables as short text chunks for retrieval.

Each chunk is one row ``(chunk_id, kind, text)`` built with ``format_string``
on the executors; the chunk table can then be indexed with
``retrieval.tfidf_index(chunks, id_col="chunk_id")``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _chunks(df: DataFrame, kind: str, key, text) -> DataFrame:
    return df.select(F.concat(F.lit(kind + ":"), key.cast("string")).alias("chunk_id"),
                     F.lit(kind).alias("kind"), text.alias("text"))


def summary_chunk(summary: DataFrame) -> DataFrame:
    text = F.format_string(
        "Weekly plan for %s: %d SKUs analysed, %d to reorder, %d at stockout risk, "
        "%d overstocked, %d dead stock, %d near expiry. Order value %d, revenue at risk %d, "
        "trapped capital %d.",
        F.col("report_date").cast("string"), "skus_analysed", "skus_to_reorder", "stockout_risk",
        "overstock", "dead_stock", "expiry_alerts", F.coalesce("total_order_value", F.lit(0)),
        F.coalesce("revenue_at_risk", F.lit(0)), F.coalesce("trapped_capital", F.lit(0)))
    return _chunks(summary, "summary", F.lit("weekly"), text)


def sku_chunks(plan: DataFrame) -> DataFrame:
    text = F.format_string(
        "SKU %s %s (%s): available %d units, 6-week forecast %d, %.1f weeks of stock, "
        "order %d units worth %s, flags %s, forecast error %s%%, delivery %s.",
        "sku_id", F.coalesce("product_name", F.lit("")), F.coalesce("category", F.lit("unknown")),
        "available", "forecast_6w", "weeks_of_stock", "final_reorder_qty",
        F.coalesce(F.col("order_value").cast("string"), F.lit("n/a")),
        F.array_join("flags", "|"), F.coalesce(F.col("mape_pct").cast("string"), F.lit("n/a")),
        F.col("delivery_date").cast("string"))
    return _chunks(plan, "sku", F.col("sku_id"), text)


def backtest_chunks(scores: DataFrame) -> DataFrame:
    hits = scores.where("in_top_k")
    text = F.format_string(
        "Stockout backtest rank %d: SKU %s %s scored %d (%s confidence), signals %s, "
        "average weekly sales %.1f.",
        "rank", "sku_id", F.coalesce("product_name", F.lit("")), "stockout_score", "confidence",
        "signals_triggered", "avg_weekly_sales")
    return _chunks(hits, "backtest", F.col("sku_id"), text)


def outlet_chunks(board: DataFrame) -> DataFrame:
    text = F.format_string("Outlet leaderboard %s rank %d: outlet %s with revenue %.2f.",
                           "board", "rank", "outlet_id", "revenue")
    return _chunks(board, "outlet", F.concat_ws("/", "board", F.col("rank").cast("string")), text)


def supplier_chunks(scorecard: DataFrame) -> DataFrame:
    text = F.format_string(
        "Supplier %s: %d SKUs, average lead time %.1f days (range %d to %d), rating %s, "
        "spread %s, typical MOQ %s.",
        "brand", "sku_count", "avg_lt", "min_lt", "max_lt", "rating", "spread",
        F.coalesce(F.col("avg_moq").cast("string"), F.lit("n/a")))
    return _chunks(scorecard, "supplier", F.col("brand"), text)


def batch_chunks(summary: DataFrame) -> DataFrame:
    text = F.format_string(
        "Batches of category %s: %d in total, %d critical (%d expired), %d warning, %d ok, "
        "mean %.1f days to expiry.",
        F.coalesce("category", F.lit("unknown")), "batches", "critical", "expired", "warning",
        "ok", "mean_days")
    return _chunks(summary, "batch", F.coalesce("category", F.lit("unknown")), text)


def order_chunks(status_summary: DataFrame) -> DataFrame:
    text = F.format_string("Purchase orders %s: %d orders worth %s with tax %s.",
                           "po_status", "orders", F.col("total_value").cast("string"),
                           F.col("tax_total").cast("string"))
    return _chunks(status_summary, "orders", F.col("po_status"), text)


def quality_chunk(quality: DataFrame) -> DataFrame:
    text = F.format_string(
        "Data quality: %d accepted and %d rejected grid rows (%.1f%% accepted), %d missing; "
        "stockout gaps %s%% and uncertain %s%% of rejects.",
        "accepted", "rejected", "acceptance_pct", "missing",
        F.coalesce(F.format_number("stockout_gap_pct", 1), F.lit("n/a")),
        F.coalesce(F.format_number("uncertain_pct", 1), F.lit("n/a")))
    return _chunks(quality, "quality", F.lit("grid"), text)


def horizon_chunks(totals: DataFrame) -> DataFrame:
    text = F.format_string("Forecast for week %s: %d units over %d SKUs.",
                           F.col("week_start_date").cast("string"), "total_units", "sku_count")
    return _chunks(totals, "horizon", F.col("week_start_date"), text)


def union_chunks(*parts: DataFrame) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
