"""Explicit schemas of the input tables and a reader for a folder of them.

Each table is one Parquet file (or folder) named ``<table>.parquet`` below a
base folder.  Reading with a fixed schema keeps column types stable whatever
the writer did, and lets Parquet prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

D = T.DateType()
S = T.StringType()
I = T.IntegerType()
L = T.LongType()
TS = T.TimestampType()
B = T.BooleanType()
DBL = T.DoubleType()


def _schema(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "sku_master": _schema(
        ("sku_id", S), ("store_id", S), ("product_name", S), ("brand", S),
        ("category", S), ("subcategory", S), ("unit_price", T.DecimalType(12, 2)),
        ("cost_price", T.DecimalType(12, 2)), ("shelf_life_days", I),
        ("moq_from_supplier", I), ("supplier_lead_time_days", I), ("hsn_code", S),
        ("gst_rate", T.DecimalType(5, 2)), ("supplier_name", S), ("supplier_gstin", S),
        ("supplier_state", S), ("is_active", B)),
    "outlet_master": _schema(
        ("outlet_id", S), ("store_id", S), ("outlet_name", S), ("outlet_type", S),
        ("city", S), ("area", S), ("channel", S)),
    "sales_history": _schema(
        ("week_start_date", D), ("sku_id", S), ("outlet_id", S), ("units_sold", I),
        ("returns", I), ("promotional_flag", I), ("upload_id", L), ("loaded_at", TS)),
    "upload_rows": _schema(
        ("upload_id", L), ("row_no", L), ("filename", S), ("uploaded_at", TS),
        ("header", S), ("week_start_date", S), ("sku_id", S), ("outlet_id", S),
        ("units_sold", I), ("returns", I), ("promotional_flag", I)),
    "stock_snapshot": _schema(
        ("sku_id", S), ("store_id", S), ("warehouse_stock", I), ("in_transit_qty", I),
        ("committed_qty", I), ("last_receipt_date", D)),
    "calendar_events": _schema(
        ("row_no", L), ("event_date", D), ("event", S), ("demand_impact", S), ("notes", S)),
    "promotions": _schema(
        ("promo_id", S), ("promo_name", S), ("start_date", D), ("end_date", D),
        ("sku_ids", S), ("uplift_pct", DBL), ("promo_type", S), ("store_id", S)),
    "batch_receipts": _schema(
        ("sku_id", S), ("store_id", S), ("batch_no", S), ("mfd_date", D),
        ("expiry_date", D), ("qty_received", I), ("receipt_date", D)),
    "lead_time_log": _schema(
        ("log_id", L), ("sku_id", S), ("store_id", S), ("order_placed_date", D),
        ("expected_receipt_date", D), ("actual_receipt_date", D)),
    "po_lines": _schema(
        ("po_number", S), ("sku_id", S), ("store_id", S), ("created_date", D),
        ("qty_ordered", I), ("unit_price", T.DecimalType(12, 2)),
        ("total_value", T.DecimalType(14, 2)), ("hsn_code", S), ("supplier_name", S),
        ("supplier_gstin", S), ("cgst_rate", T.DecimalType(5, 2)),
        ("sgst_rate", T.DecimalType(5, 2)), ("igst_rate", T.DecimalType(5, 2)),
        ("po_status", S), ("updated_at", TS)),
    "po_events": _schema(
        ("event_id", L), ("store_id", S), ("po_number", S), ("action", S), ("event_at", TS),
        ("user_name", S), ("sku_id", S), ("qty", I), ("cost_price", T.DecimalType(12, 2)),
        ("vendor", S)),
    "sku_upload_rows": _schema(
        ("upload_id", L), ("row_no", L), ("uploaded_at", TS), ("header", S), ("store_id", S),
        ("sku_id", S), ("product_name", S), ("brand", S), ("category", S),
        ("unit_price", T.DecimalType(12, 2)), ("cost_price", T.DecimalType(12, 2)),
        ("shelf_life_days", I), ("moq_from_supplier", I), ("supplier_lead_time_days", I)),
    "sku_edits": _schema(
        ("edit_no", L), ("store_id", S), ("action", S), ("sku_id", S), ("fields", T.ArrayType(S)),
        ("product_name", S), ("brand", S), ("category", S), ("unit_price", T.DecimalType(12, 2)),
        ("cost_price", T.DecimalType(12, 2)), ("shelf_life_days", I), ("moq_from_supplier", I),
        ("supplier_lead_time_days", I), ("hsn_code", S), ("gst_rate", T.DecimalType(5, 2)),
        ("supplier_name", S), ("supplier_gstin", S), ("supplier_state", S)),
    "stock_adjustments": _schema(
        ("adjustment_id", L), ("store_id", S), ("sku_id", S), ("field", S), ("old_value", I),
        ("new_value", I), ("reason", S), ("user_name", S), ("adjusted_at", TS), ("event", S)),
    "scans": _schema(
        ("scan_id", L), ("sku_code", S), ("product_name", S), ("qty_received", I),
        ("batch_expiry", D), ("scanned_at", TS), ("received_at", TS), ("store_id", S),
        ("device_id", S)),
    "forecast_runs": _schema(
        ("run_date", D), ("sku_id", S), ("week_start_date", D), ("forecasted_units", I),
        ("lower_bound", I), ("upper_bound", I), ("model_used", S), ("mape_score", DBL),
        ("confidence_flag", S)),
    "documents": _schema(
        ("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L)),
    "benchmark": _schema(("item_id", L), ("text", S)),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class TableSet:
    """Lazily read input tables of one folder, each at most once per object."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]
