"""Supplier, batch and purchase-order jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import purchasing, supply
from shelfwise.plans.context import Datasets
from shelfwise.sources import SCHEMAS
from shelfwise.sources.stored_tables import StoredTable, maintained

# The store and day purchase orders are raised for in the weekly run.
DEFAULT_STORE = "ST-00-01"


def sku_lead_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual lead time per SKU from completed deliveries."""
    d = Datasets(spark, tables_dir)
    return supply.sku_lead_times(d.t.lead_time_log, d.skus)


def network_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network-wide lead time and its festive planning figure."""
    d = Datasets(spark, tables_dir)
    return supply.network_lead_time(d.t.lead_time_log, d.skus)


def supplier_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand ratings from their SKUs' lead times."""
    return supply.supplier_scorecard(sku_lead_times(spark, tables_dir))


def supplier_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of raw delivery lead times per brand."""
    d = Datasets(spark, tables_dir)
    return supply.supplier_volatility(d.t.lead_time_log, d.skus)


def _status(d: Datasets) -> DataFrame:
    return supply.batch_expiry_status(d.t.batch_receipts, d.skus, d.as_of)


def batch_expiry_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expiry status of every stocked batch."""
    return _status(Datasets(spark, tables_dir))


def batch_expiry_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches per expiry status and mean days left, per category."""
    return supply.batch_expiry_summary(_status(Datasets(spark, tables_dir)))


def critical_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight expired or critical batches closest to expiry."""
    return supply.critical_batches(_status(Datasets(spark, tables_dir)))


def unexpired_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity per SKU in batches not yet expired."""
    d = Datasets(spark, tables_dir)
    return supply.unexpired_stock(d.t.batch_receipts, d.skus, d.as_of)


def po_eligibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reorder lines and the supplier fields that block a tax invoice."""
    d = Datasets(spark, tables_dir)
    return purchasing.po_eligibility(d.plan, d.skus)


def po_tax_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GST-priced eligible order lines."""
    d = Datasets(spark, tables_dir)
    return purchasing.po_tax_lines(purchasing.po_eligibility(d.plan, d.skus), d.skus)


# What tells the rows of the order-line log apart.
LINE_STATUS = ["store_id", "po_number", "sku_id", "po_status", "updated_at"]


def order_log(spark: SparkSession, store_dir: str | None) -> StoredTable:
    """Order lines that these jobs appended, by the day the order was created."""
    return maintained(spark, store_dir, "order_lines", SCHEMAS["po_lines"], "created_date")


def _all_lines(d: Datasets, log: StoredTable) -> DataFrame:
    return d.t.po_lines.unionByName(log.read())


def _raise_drafts(spark: SparkSession, tables_dir: str, store_id: str, day: dt.date | None,
                  store_dir: str | None) -> tuple[DataFrame, DataFrame]:
    """Number the week's order lines and append them to the log as drafts;
    SKUs that the log holds as drafts of this store and day are left out."""
    d = Datasets(spark, tables_dir)
    day = day or d.as_of
    log = order_log(spark, store_dir)
    drafted = log.read([day]).where((F.col("store_id") == store_id) & (F.col("po_status") == "draft"))
    lines = purchasing.po_tax_lines(purchasing.po_eligibility(d.plan, d.skus), d.skus)
    numbered = d.keep(purchasing.purchase_order_drafts(
        lines.join(drafted, "sku_id", "left_anti"), _all_lines(d, log), store_id, day))
    stamp = dt.datetime.combine(day, dt.time(0, 0))
    return numbered, log.append_new(purchasing.draft_order_lines(numbered, d.skus, store_id, day, stamp), LINE_STATUS)


def purchase_order_drafts(spark: SparkSession, tables_dir: str, store_id: str = DEFAULT_STORE,
                          day: dt.date | None = None, store_dir: str | None = None) -> DataFrame:
    """One draft purchase order per supplier, its lines appended to the
    order-line log; run again for the same day, it raises none."""
    return purchasing.draft_summary(_raise_drafts(spark, tables_dir, store_id, day, store_dir)[0])


def draft_order_lines(spark: SparkSession, tables_dir: str, store_id: str = DEFAULT_STORE,
                      day: dt.date | None = None, store_dir: str | None = None) -> DataFrame:
    """The draft lines that the week's purchase orders add to the order-line log."""
    return _raise_drafts(spark, tables_dir, store_id, day, store_dir)[1]


def approve_order_lines(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Orders that planners approved directly, appended to the order-line log."""
    d, log = Datasets(spark, tables_dir), order_log(spark, store_dir)
    return log.append_new(purchasing.approve_direct_orders(d.t.po_events, d.skus, _all_lines(d, log)), LINE_STATUS)


def po_status_events(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Status rows that approve and receive requests add to the order-line log;
    they are appended once, so a rerun returns none."""
    d, log = Datasets(spark, tables_dir), order_log(spark, store_dir)
    return log.append_new(purchasing.po_status_events(_all_lines(d, log), d.t.po_events), LINE_STATUS)


def requests_without_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approve and receive requests that name no existing purchase order."""
    t = Datasets(spark, tables_dir).t
    return purchasing.requests_without_order(t.po_lines, t.po_events)


def po_status_merge(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Current state of every purchase-order line, written to the table
    ``current_order_lines``."""
    d = Datasets(spark, tables_dir)
    lines = purchasing.po_status_merge(_all_lines(d, order_log(spark, store_dir)))
    return maintained(spark, store_dir, "current_order_lines", lines.schema).replace(lines)


def stock_adjustment_audit(spark: SparkSession, tables_dir: str, store_ids: list[str] | None = None,
                           store_dir: str | None = None) -> DataFrame:
    """Append manual stock adjustments to the audit log and list them newest
    first with their difference, for the permitted stores (``None``: all)."""
    log = maintained(spark, store_dir, "stock_adjustments", SCHEMAS["stock_adjustments"], F.trunc("adjusted_at", "month"))
    log.append_new(Datasets(spark, tables_dir).t.stock_adjustments, ["adjustment_id"])
    return purchasing.audit_trail(log.read(), store_ids)


def po_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase orders rebuilt from their current lines."""
    return purchasing.po_rollup(purchasing.po_status_merge(Datasets(spark, tables_dir).t.po_lines))


def po_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, value and tax per current status."""
    return purchasing.po_status_summary(po_rollup(spark, tables_dir))


def in_transit_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved lines in transit: ETA, progress and lateness."""
    d = Datasets(spark, tables_dir)
    return purchasing.in_transit_orders(purchasing.po_status_merge(d.t.po_lines), d.skus, d.as_of)
