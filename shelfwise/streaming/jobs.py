"""Structured Streaming forms of the receipt, sales and upload flows.

Every stream keeps a maintained table current (``sources.stored_tables``).
``foreachBatch`` merges each micro-batch into the parts of the table that it touches,
with the rule of the batch job (latest load wins, one row per scan, ...), so the
streaming result equals the batch result whatever the micro-batch boundaries, and a
late row costs no more than the week or day it belongs to.  A change and the number of
its micro-batch take effect together; a micro-batch replayed after a restart is
therefore never counted twice.  No per-key state is held in memory and none expires,
so nothing comes too late.  Progress lives in the query's checkpoint folder;
``trigger(availableNow=True)`` processes what has arrived and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import accuracy, sales, uploads
from shelfwise.sources.attempts import one_per_slot, write_attempt
from shelfwise.sources.stored_tables import StoredTable
from shelfwise.sources.tables import SCHEMAS
from shelfwise.functions import strip_ws

DEFAULT_SHELF_LIFE = 365


def read_stream(spark: SparkSession, source_dir: str, table: str, files: str | None = None,
                max_files: int | None = None) -> DataFrame:
    """A file stream over ``source_dir`` with the table's explicit schema.
    ``files`` is a glob of the file names to pick up."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files:
        reader = reader.option("pathGlobFilter", files)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def run_to_end(stream: DataFrame, fn, checkpoint: str) -> None:
    """Process everything available, then stop; resumable from ``checkpoint``."""
    q = (stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_partials(spark: SparkSession, path: str, schema) -> DataFrame:
    """All committed micro-batch partials under ``path``, one attempt each."""
    paths = one_per_slot(spark, f"{path}/batch_id=*")
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


# ---- scans -------------------------------------------------------------

SCAN_CONTENT = ["sku_code", "qty_received", "batch_expiry", "scanned_at", "store_id"]
SCAN_SCHEMA = ("scan_id long, sku_code string, qty_received int, batch_expiry date, "
               "scanned_at timestamp, store_id string, first_received_at timestamp, copies long")


def merge_scans(scans: DataFrame) -> DataFrame:
    """One row per scan: the content of its earliest copy and the copies received."""
    first = F.min_by(F.struct(*SCAN_CONTENT), "first_received_at")
    return (scans.groupBy("scan_id")
            .agg(first.alias("c"), F.min("first_received_at").alias("first_received_at"),
                 F.sum("copies").cast("long").alias("copies"))
            .select("scan_id", "c.*", "first_received_at", "copies"))


def dedupe_scans(spark: SparkSession, scans: DataFrame, work_dir: str) -> DataFrame:
    """Count every scan once, however late it comes: one row per ``scan_id``
    with its content, the earliest arrival and the number of copies received.

    Scans are kept by the day they were made, which all copies share.  A
    micro-batch reads and rewrites only the days it has scans of.
    """
    table = StoredTable(spark, f"{work_dir}/scans", SCAN_SCHEMA, F.to_date("scanned_at"))

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= table.mark():
            return
        new = merge_scans(batch.withColumn("first_received_at", F.col("received_at"))
                          .withColumn("copies", F.lit(1).cast("long"))).persist()
        table.replace(merge_scans(table.read(table.parts_of(new)).unionByName(new)), mark=batch_id)
        new.unpersist()

    run_to_end(scans, write, f"{work_dir}/scan_checkpoint")
    return table.read()


def accept_scans(scans: DataFrame, skus: DataFrame) -> DataFrame:
    """Scans with ``accepted`` and a quarantine ``reason``: the trimmed code
    must name a known SKU of the scan's store."""
    code = strip_ws("sku_code")
    m = skus.select(F.col("sku_id").alias("_sku"), F.col("store_id").alias("_store"),
                    "shelf_life_days")
    j = scans.withColumn("_code", code).join(m, F.col("_code") == F.col("_sku"), "left")
    reason = (F.when(F.col("_code").isNull() | (F.col("_code") == ""), "EMPTY_CODE")
              .when(F.col("_sku").isNull(), "UNKNOWN_SKU")
              .when(~F.col("_store").eqNullSafe(F.col("store_id")), "OTHER_STORE"))
    return j.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def scan_batches(accepted: DataFrame) -> DataFrame:
    """Batch records of accepted scans."""
    day = F.to_date("scanned_at")
    life = F.when(F.col("shelf_life_days").isNull() | (F.col("shelf_life_days") == 0),
                  F.lit(DEFAULT_SHELF_LIFE)).otherwise(F.col("shelf_life_days"))
    return accepted.select(
        "scan_id", F.col("_code").alias("sku_id"), F.col("_store").alias("store_id"),
        F.concat(F.lit("SCAN-"), F.substring("_code", -3, 3), F.lit("-"),
                 F.date_format("scanned_at", "MMddHHmm")).alias("batch_no"),
        day.alias("mfd_date"),
        F.coalesce(F.col("batch_expiry"), F.date_add(day, life)).alias("expiry_date"),
        F.coalesce(F.col("qty_received"), F.lit(1)).cast("int").alias("qty_received"),
        day.alias("receipt_date"))


RECEIPT_SCHEMA = ("scan_id long, sku_id string, store_id string, batch_no string, mfd_date date, "
                  "expiry_date date, qty_received int, receipt_date date")
QUARANTINE_SCHEMA = ("scan_id long, sku_code string, store_id string, scanned_at timestamp, "
                     "received_at timestamp, reason string")


def receipts_table(spark: SparkSession, work_dir: str) -> StoredTable:
    """Batch records by receipt day, with the micro-batch that brought each."""
    return StoredTable(spark, f"{work_dir}/batches", f"{RECEIPT_SCHEMA}, micro_batch long", "receipt_date")


def _add_receipts(receipts: StoredTable, quarantine: StoredTable, skus: DataFrame, batch: DataFrame,
                  batch_id: int) -> None:
    """Append a micro-batch's scans that neither table holds yet."""
    checked = accept_scans(_first_copies(batch), skus).persist()
    if batch_id > receipts.mark():
        receipts.append_new(scan_batches(checked.where("accepted"))
                            .withColumn("micro_batch", F.lit(batch_id).cast("long")), ["scan_id"], mark=batch_id)
    if batch_id > quarantine.mark():
        quarantine.append_new(checked.where(~F.col("accepted")), ["scan_id"], mark=batch_id)
    checked.unpersist()


def scans_to_batches(spark: SparkSession, scans: DataFrame, skus: DataFrame,
                     work_dir: str) -> tuple[DataFrame, DataFrame]:
    """Append batch rows of accepted scans and quarantine the rest, per
    micro-batch; returns (batches, quarantine), one row per scan."""
    receipts = receipts_table(spark, work_dir)
    quarantine = StoredTable(spark, f"{work_dir}/quarantine", QUARANTINE_SCHEMA, F.to_date("scanned_at"))
    run_to_end(scans, lambda batch, batch_id: _add_receipts(receipts, quarantine, skus, batch, batch_id),
               f"{work_dir}/batch_checkpoint")
    return receipts.read().drop("micro_batch"), quarantine.read()


def _first_copies(batch: DataFrame) -> DataFrame:
    """One row per scan in the micro-batch: its earliest-received copy."""
    return (batch.groupBy("scan_id")
            .agg(F.min_by(F.struct(*[c for c in batch.columns if c != "scan_id"]), "received_at")
                 .alias("r"))
            .select("scan_id", "r.*"))


STOCK_SCHEMA = "sku_id string, warehouse_stock long, last_receipt_date date, scanned_units long"


def live_stock(spark: SparkSession, scans: DataFrame, skus: DataFrame, stock: DataFrame,
               work_dir: str) -> DataFrame:
    """Warehouse stock kept current while scans arrive.

    Each micro-batch adds its new receipts and writes the SKUs whose stock changed,
    with their new stock, to ``stock_updates/batch_id=<n>``.  The running totals hold
    one row per scanned SKU.  Returns the whole snapshot with all receipts added.
    """
    receipts = receipts_table(spark, work_dir)
    quarantine = StoredTable(spark, f"{work_dir}/quarantine", QUARANTINE_SCHEMA, F.to_date("scanned_at"))
    totals = StoredTable(spark, f"{work_dir}/scanned_stock",
                         "sku_id string, scanned_units long, last_receipt_date date, micro_batch long")

    def write(batch: DataFrame, batch_id: int) -> None:
        _add_receipts(receipts, quarantine, skus, batch, batch_id)
        if batch_id > totals.mark():
            days = [r[0] for r in batch.select(F.to_date("scanned_at")).distinct().collect()]
            new = receipts.read(days).where(F.col("micro_batch") == batch_id).select(
                "sku_id", F.col("qty_received").alias("scanned_units"),
                F.col("receipt_date").alias("last_receipt_date"), "micro_batch")
            totals.replace(totals.read().unionByName(new).groupBy("sku_id").agg(
                F.sum("scanned_units").alias("scanned_units"), F.max("last_receipt_date").alias("last_receipt_date"),
                F.max("micro_batch").alias("micro_batch")), mark=batch_id)
        changed = totals.read().where(F.col("micro_batch") == batch_id)
        write_attempt(add_receipts(stock.join(changed, "sku_id", "left_semi"), changed),
                      f"{work_dir}/stock_updates/batch_id={batch_id}")

    run_to_end(scans, write, f"{work_dir}/stock_checkpoint")
    return add_receipts(stock, totals.read())


def add_receipts(stock: DataFrame, totals: DataFrame) -> DataFrame:
    """Snapshot stock plus each SKU's scanned units."""
    scanned = totals.select("sku_id", "scanned_units", F.col("last_receipt_date").alias("_last"))
    j = stock.join(scanned, "sku_id", "left")
    return j.select("sku_id",
                    (F.col("warehouse_stock") + F.coalesce("scanned_units", F.lit(0))).cast("long")
                    .alias("warehouse_stock"),
                    F.coalesce("_last", "last_receipt_date").alias("last_receipt_date"),
                    F.coalesce("scanned_units", F.lit(0)).cast("long").alias("scanned_units"))


# ---- sales -----------------------------------------------------------------

LOG_SCHEMA = ("week_start_date date, sku_id string, forecasted_units long, actual_units long, "
              "mape_contribution double")


def current_sales_table(spark: SparkSession, work_dir: str) -> StoredTable:
    """Current sales by week, as ``upsert_sales`` maintains them; hand
    ``.read()`` to the jobs as their ``current_sales``."""
    return StoredTable(spark, f"{work_dir}/current_sales", SCHEMAS["sales_history"], "week_start_date")


def merge_loads(table: StoredTable, loads: DataFrame, mark: int | None = None) -> list[str]:
    """Merge new loads into the weeks of current sales they belong to, and
    return these weeks."""
    weeks = table.parts_of(loads)
    if mark is None or mark > table.mark():
        table.replace(sales.latest_sales_rows(table.read(weeks).unionByName(loads)), mark=mark)
    return weeks


def upsert_sales(spark: SparkSession, sales_stream: DataFrame, work_dir: str) -> DataFrame:
    """Current sales maintained from a stream of loads; equal to
    ``latest_sales_rows`` over everything read."""
    table = current_sales_table(spark, work_dir)
    run_to_end(sales_stream, lambda batch, batch_id: merge_loads(table, batch, batch_id) and None,
               f"{work_dir}/sales_checkpoint")
    return table.read()


def weekly_actuals_stream(spark: SparkSession, sales_stream: DataFrame, forecast_runs: DataFrame,
                          skus: DataFrame, work_dir: str) -> DataFrame:
    """The accuracy log kept current as sales loads arrive: each micro-batch
    merges its loads, then writes the log of the weeks it touched and of weeks that
    closed since."""
    current = current_sales_table(spark, work_dir)
    log = StoredTable(spark, f"{work_dir}/accuracy_log", LOG_SCHEMA, "week_start_date")
    forecast_weeks = {str(r[0]) for r in forecast_runs.select("week_start_date").distinct().collect()}

    def write(batch: DataFrame, batch_id: int) -> None:
        touched = set(merge_loads(current, batch, batch_id))
        if batch_id <= log.mark() or not current.parts():
            return
        last = max(current.parts())
        due = {w for w in forecast_weeks if w <= last and (w in touched or w not in log.parts())}
        rows = accuracy.accuracy_log(forecast_runs.where(F.col("week_start_date").cast("string").isin(*due)),
                                     current.read(due), skus, last_sales_week=F.lit(last).cast("date"))
        log.replace(rows, parts=sorted(due), mark=batch_id)

    run_to_end(sales_stream, write, f"{work_dir}/actuals_checkpoint")
    return log.read()


# ---- uploads ---------------------------------------------------------------

def validate_upload_stream(spark: SparkSession, rows_stream: DataFrame, skus: DataFrame,
                           outlets: DataFrame, work_dir: str) -> DataFrame:
    """Validate files as they arrive (a file is complete in its micro-batch):
    accepted rows, rejects and one history row per file, each written per
    file so a replayed file replaces its own output."""
    def write(batch: DataFrame, batch_id: int) -> None:
        verdicts = uploads.validate_rows(batch, skus, outlets).cache()
        slot = f"batch_id={batch_id}"
        write_attempt(verdicts.select(*uploads.VERDICT_COLUMNS), f"{work_dir}/verdicts/{slot}")
        write_attempt(uploads.accepted_sales_rows(verdicts), f"{work_dir}/accepted/{slot}")
        write_attempt(verdicts.where(~F.col("accepted")).select(
            "upload_id", "row_no", "reasons", "file_error"), f"{work_dir}/rejects/{slot}")
        write_attempt(uploads.file_report(verdicts), f"{work_dir}/history/{slot}")
        verdicts.unpersist()

    run_to_end(rows_stream, write, f"{work_dir}/upload_checkpoint")
    schema = "upload_id long, row_no long, accepted boolean, reasons array<string>, high_units boolean"
    # A file replayed in a later micro-batch yields the same verdicts again.
    return read_partials(spark, f"{work_dir}/verdicts", schema).dropDuplicates(["upload_id", "row_no"])


def upload_history(spark: SparkSession, work_dir: str) -> DataFrame:
    """One history row per validated file."""
    schema = ("upload_id long, filename string, uploaded_at timestamp, rows_received long, "
              "rows_accepted long, rows_rejected long, acceptance_pct double, is_valid boolean, "
              "file_error string")
    return read_partials(spark, f"{work_dir}/history", schema).dropDuplicates(["upload_id"])
