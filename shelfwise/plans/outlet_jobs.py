"""Outlet analytics and master-data jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import masters, outlets
from shelfwise.plans.context import Datasets
from shelfwise.sources import SCHEMAS
from shelfwise.sources.stored_tables import maintained

# Stores a user may see in the store-scoped listing, and the SKU search of
# the catalogue page.
DEFAULT_SCOPE = ["ST-00-01"]
DEFAULT_SEARCH = ("shampoo", "personal_care", 2)


def outlet_run_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average weekly units per outlet over the last eight weeks."""
    d = Datasets(spark, tables_dir)
    return outlets.outlet_run_rate(d.sales_since(outlets.RECENT_DAYS), d.outlets)


def outlet_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top and bottom outlets by revenue, last week and last eight weeks."""
    d = Datasets(spark, tables_dir)
    return outlets.outlet_leaderboard(d.current_sales, d.skus)


def channel_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight-week revenue per channel, outlet counts and revenue per outlet."""
    d = Datasets(spark, tables_dir)
    return outlets.channel_rollup(d.sales_since(outlets.RECENT_DAYS), d.skus, d.outlets)


def outlet_network_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlet counts and shares per city and per channel."""
    return outlets.outlet_network_summary(Datasets(spark, tables_dir).outlets)


def silent_outlets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlets that reported regularly but not in the last two weeks."""
    d = Datasets(spark, tables_dir)
    return outlets.silent_outlets(d.current_sales, d.outlets)


def outlet_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How regularly each outlet reports, bucketed."""
    d = Datasets(spark, tables_dir)
    return outlets.outlet_coverage(d.current_sales, d.outlets)


def outlet_channel_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlets whose channel disagrees with their type, channel corrected."""
    return masters.reconcile_channel(Datasets(spark, tables_dir).outlets)


def _new_master(spark: SparkSession, store_dir: str | None, skus: DataFrame) -> DataFrame:
    """Write a new version of the SKU master; readers keep the old one until
    it is complete."""
    return maintained(spark, store_dir, "sku_master", SCHEMAS["sku_master"]).replace(skus)


def tax_field_backfill(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """SKU master with placeholder supplier and tax fields filled in."""
    d = Datasets(spark, tables_dir)
    filled = d.keep(masters.backfill_tax_fields(d.skus))
    _new_master(spark, store_dir, masters.with_tax_fields(d.skus, filled))
    return filled


def sku_master_upsert(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """SKU master with the uploaded SKU files merged in."""
    d = Datasets(spark, tables_dir)
    return _new_master(spark, store_dir, masters.upsert_skus(d.skus, d.t.sku_upload_rows))


def sku_master_edits(spark: SparkSession, tables_dir: str, store_ids: list[str] | None = None,
                     store_dir: str | None = None) -> DataFrame:
    """SKU master after the single edits made in the permitted stores (``None``: all)."""
    d = Datasets(spark, tables_dir)
    return _new_master(spark, store_dir, masters.edit_skus(d.skus, d.t.sku_edits, store_ids))


def store_scope_listing(spark: SparkSession, tables_dir: str,
                        store_ids: list[str] | None = DEFAULT_SCOPE) -> DataFrame:
    """SKUs and outlets visible to a user of the given stores (None: all)."""
    d = Datasets(spark, tables_dir)
    return masters.scope_to_stores(d.skus, d.outlets, store_ids)


def sku_search_page(spark: SparkSession, tables_dir: str, text: str = DEFAULT_SEARCH[0],
                    category: str | None = DEFAULT_SEARCH[1], page: int = DEFAULT_SEARCH[2]
                    ) -> DataFrame:
    """One page of a SKU master search."""
    return masters.search_skus(Datasets(spark, tables_dir).skus, text, category, page)
