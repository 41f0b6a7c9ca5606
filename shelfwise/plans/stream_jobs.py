"""Streaming jobs over the tables folder, run until everything available
has been processed.  Sinks and checkpoints go to a fresh folder below the
cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans.context import Datasets
from shelfwise.session import scratch_path
from shelfwise.sources.attempts import is_folder
from shelfwise.streaming import jobs


def _stream(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """A table as a stream: the files of its folder, or its only file."""
    path = f"{tables_dir}/{table}.parquet"
    if is_folder(spark, path):
        return jobs.read_stream(spark, path, table)
    return jobs.read_stream(spark, tables_dir, table, files=f"{table}.parquet")


def scan_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every device scan counted once, however often it was re-sent."""
    return jobs.dedupe_scans(spark, _stream(spark, tables_dir, "scans"),
                             scratch_path(spark, "scan-dedupe"))


def _scan_batches(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return jobs.scans_to_batches(spark, _stream(spark, tables_dir, "scans"), Datasets(spark, tables_dir).skus,
                                 scratch_path(spark, "scan-batches"))


def scans_to_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch records of accepted scans (rejected scans are quarantined)."""
    return _scan_batches(spark, tables_dir)[0]


def running_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse stock with accepted scanned receipts added."""
    d = Datasets(spark, tables_dir)
    return jobs.live_stock(spark, _stream(spark, tables_dir, "scans"), d.skus, d.t.stock_snapshot,
                           scratch_path(spark, "live-stock"))


def sales_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current sales maintained from the stream of loads."""
    return jobs.upsert_sales(spark, _stream(spark, tables_dir, "sales_history"),
                             scratch_path(spark, "sales-upsert"))


def weekly_actuals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecast accuracy log kept current as sales loads stream in."""
    d = Datasets(spark, tables_dir)
    return jobs.weekly_actuals_stream(spark, _stream(spark, tables_dir, "sales_history"),
                                      d.t.forecast_runs, d.skus, scratch_path(spark, "actuals"))


def upload_stream_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload rows validated file by file as they arrive."""
    d = Datasets(spark, tables_dir)
    return jobs.validate_upload_stream(spark, _stream(spark, tables_dir, "upload_rows"), d.skus,
                                       d.outlets, scratch_path(spark, "uploads"))



def scan_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scans rejected on receipt, each once, with the reason."""
    return _scan_batches(spark, tables_dir)[1]


def upload_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One history row per uploaded file as the stream validated it, with
    the drift warning computed from the files before it."""
    from shelfwise.operators import uploads
    d = Datasets(spark, tables_dir)
    work = scratch_path(spark, "uploads")
    jobs.validate_upload_stream(spark, _stream(spark, tables_dir, "upload_rows"), d.skus,
                                d.outlets, work)
    history = jobs.upload_history(spark, work)
    return history.join(uploads.drift_warnings(history), "upload_id")
