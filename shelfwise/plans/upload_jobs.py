"""Sales upload validation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import uploads
from shelfwise.plans.context import Datasets
from shelfwise.sources import SCHEMAS
from shelfwise.sources.stored_tables import maintained
from shelfwise.streaming.jobs import merge_loads


def _verdicts(d: Datasets) -> DataFrame:
    return uploads.validate_rows(d.t.upload_rows, d.skus, d.outlets)


def sales_upload_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every uploaded row accepted or rejected, with its reasons."""
    return _verdicts(Datasets(spark, tables_dir)).select(*uploads.VERDICT_COLUMNS)


def upload_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per uploaded file."""
    return uploads.file_report(_verdicts(Datasets(spark, tables_dir)))


def upload_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of each rejection reason and warning per file."""
    return uploads.reason_counts(_verdicts(Datasets(spark, tables_dir)))


def upload_drift_warning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose accepted rows fell well below the previous four files."""
    return uploads.drift_warnings(uploads.file_report(_verdicts(Datasets(spark, tables_dir))))


def sales_upload_merge(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Current sales with the accepted upload rows merged in, as a table by week.

    In a folder that already holds current sales, only the weeks that the uploads
    touch are written anew; otherwise the whole history comes first.  Readers keep
    the previous version until the write commits.
    """
    d = Datasets(spark, tables_dir)
    table = maintained(spark, store_dir, "current_sales", SCHEMAS["sales_history"], "week_start_date")
    if not table.version():
        return table.replace(uploads.merge_uploads(d.t.sales_history, _verdicts(d)))
    merge_loads(table, d.keep(uploads.accepted_sales_rows(_verdicts(d))))
    return table.read()
