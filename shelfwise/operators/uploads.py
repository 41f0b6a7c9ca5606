"""Sales upload validation: file gates, row checks, reports, drift, merge.

Uploaded files arrive as raw rows (``upload_rows``): one row per line with
the file's id, line number and header.  File-level checks are aggregates per
``upload_id``; row checks are projections; repeated keys are found with a
window per (file, key), whose groups hold only the repeats of one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import strip_ws
from shelfwise.functions.ranking import global_index
from shelfwise.operators.sales import latest_sales_rows

REQUIRED_COLUMNS = ["week_start_date", "sku_id", "outlet_id", "units_sold"]
HIGH_UNITS = 10000
DRIFT_FILES = 4
DRIFT_PCT = 15.0
FILE_REASONS = ["PARSE_ERROR", "MISSING_COLUMNS", "INVALID_DATE_FORMAT"]
HIGH_UNITS_CODE = "SUSPICIOUSLY_HIGH_UNITS"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def parse_week(c):
    """A typed week text as a date: trimmed, strictly yyyy-MM-dd, else null."""
    t = strip_ws(c)
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def file_gates(rows: DataFrame) -> DataFrame:
    """Per file: the first failing gate (or null), its row count, name and time."""
    names = F.transform(F.split(F.col("header"), ","), lambda x: strip_ws(x))
    lacks = F.exists(F.array(*[F.lit(c) for c in REQUIRED_COLUMNS]),
                     lambda c: ~F.array_contains(names, c))
    wk = F.col("week_start_date")
    bad_date = wk.isNotNull() & parse_week(wk).isNull()
    agg = rows.groupBy("upload_id").agg(
        F.max("header").alias("header"),
        F.count(F.lit(1)).alias("n_rows"),
        F.bool_or(bad_date).alias("_bad_date"),
        F.max("filename").alias("filename"),
        F.max("uploaded_at").alias("uploaded_at"))
    gate = (F.when(F.col("header").isNull(), "PARSE_ERROR")
            .when(F.coalesce(lacks, F.lit(True)), "MISSING_COLUMNS")
            .when(F.col("_bad_date"), "INVALID_DATE_FORMAT"))
    return agg.select("upload_id", "filename", "uploaded_at", "n_rows",
                      gate.alias("file_error"))


def validate_rows(rows: DataFrame, skus: DataFrame, outlets: DataFrame) -> DataFrame:
    """Every upload row with ``accepted``, ``reasons`` and ``high_units``,
    plus ``file_error`` and the parsed row values."""
    gates = file_gates(rows)
    known_sku = skus.select("sku_id").distinct().withColumn("_ks", F.lit(True))
    known_outlet = outlets.select("outlet_id").distinct().withColumn("_ko", F.lit(True))
    # A row repeats a key when a smaller row_no of its file has the same
    # (trimmed week, SKU, outlet); nulls count as equal.  The first row_no
    # per key is a hash aggregate (no group is ever gathered in one task)
    # joined back null-safely, so even a file whose rows share one key
    # stays spread over the cluster.
    keyed = rows.withColumn("_wk", strip_ws("week_start_date"))
    first = (keyed.groupBy("upload_id", "_wk", "sku_id", "outlet_id")
             .agg(F.min("row_no").alias("_first"))
             .select(F.col("upload_id").alias("_u"), F.col("_wk").alias("_w"),
                     F.col("sku_id").alias("_s"), F.col("outlet_id").alias("_o"), "_first"))
    on = ((F.col("upload_id") == F.col("_u")) & F.col("_wk").eqNullSafe(F.col("_w"))
          & F.col("sku_id").eqNullSafe(F.col("_s")) & F.col("outlet_id").eqNullSafe(F.col("_o")))
    j = (keyed.join(first, on).withColumn("_dup", F.col("row_no") > F.col("_first"))
         .drop("_u", "_w", "_s", "_o", "_first", "_wk")
         .join(gates.select("upload_id", "file_error"), "upload_id")
         .join(known_sku, "sku_id", "left").join(known_outlet, "outlet_id", "left"))
    u = F.col("units_sold")
    row_reasons = F.filter(F.array(
        F.when(u < 0, F.lit("NEGATIVE_UNITS")),
        F.when(u.isNull(), F.lit("NULL_UNITS")),
        F.when(F.col("_ks").isNull(), F.lit("UNKNOWN_SKU")),
        F.when(F.col("_ko").isNull(), F.lit("UNKNOWN_OUTLET")),
        F.when(F.col("_dup"), F.lit("DUPLICATE_ROWS"))), lambda x: x.isNotNull())
    gated = F.col("file_error").isNotNull()
    reasons = F.when(gated, F.array(F.col("file_error"))).otherwise(row_reasons)
    return j.select(
        "upload_id", "row_no", (F.size(reasons) == 0).alias("accepted"), reasons.alias("reasons"),
        (~gated & F.coalesce(u > HIGH_UNITS, F.lit(False))).alias("high_units"),
        "file_error", "filename", "uploaded_at", "week_start_date", "sku_id", "outlet_id",
        "units_sold", "returns", "promotional_flag")


VERDICT_COLUMNS = ["upload_id", "row_no", "accepted", "reasons", "high_units"]


def file_report(verdicts: DataFrame) -> DataFrame:
    """One row per file: received, accepted, rejected, rate, validity, error."""
    err = F.col("file_error")
    agg = verdicts.groupBy("upload_id").agg(
        F.max("filename").alias("filename"), F.max("uploaded_at").alias("uploaded_at"),
        F.max(err).alias("file_error"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if("accepted").alias("_acc"))
    gated = F.col("file_error").isNotNull()
    received = F.when(F.col("file_error") == "PARSE_ERROR", F.lit(0)).otherwise(F.col("_n"))
    acc = F.when(gated, F.lit(0)).otherwise(F.col("_acc"))
    rej = F.when(gated, F.lit(0)).otherwise(F.col("_n") - F.col("_acc"))
    out = agg.select("upload_id", "filename", "uploaded_at",
                     received.cast("long").alias("rows_received"),
                     acc.cast("long").alias("rows_accepted"),
                     rej.cast("long").alias("rows_rejected"), "file_error")
    return out.select(
        "upload_id", "filename", "uploaded_at", "rows_received", "rows_accepted", "rows_rejected",
        F.bround(F.col("rows_accepted") * 100.0 / F.greatest(F.col("rows_received"), F.lit(1)), 1)
        .alias("acceptance_pct"),
        (F.col("rows_accepted") > 0).alias("is_valid"), "file_error")


def reason_counts(verdicts: DataFrame) -> DataFrame:
    """Count of each reason and warning per file (counts above 0 only)."""
    gated = F.col("file_error").isNotNull()
    row_codes = (verdicts.where(~gated)
                 .select("upload_id", F.explode(F.array_union(
                     F.col("reasons"),
                     F.when(F.col("high_units"), F.array(F.lit(HIGH_UNITS_CODE)))
                     .otherwise(F.array().cast("array<string>")))).alias("code")))
    per_row = row_codes.groupBy("upload_id", "code").agg(F.count(F.lit(1)).alias("row_count"))
    files = verdicts.where(gated).groupBy("upload_id").agg(
        F.max("file_error").alias("code"), F.count(F.lit(1)).alias("_n"))
    per_file = files.select(
        "upload_id", "code",
        F.when(F.col("code") == "INVALID_DATE_FORMAT", F.col("_n")).otherwise(F.lit(1))
        .cast("long").alias("row_count"))
    return (per_row.unionByName(per_file).where(F.col("row_count") > 0)
            .withColumn("is_warning", F.col("code") == HIGH_UNITS_CODE))


def drift_warnings(report: DataFrame, n: int = DRIFT_FILES, pct: float = DRIFT_PCT) -> DataFrame:
    """Warn when a file's accepted rows fall ``pct`` below the mean of the
    ``n`` files uploaded before it.  Files are numbered in upload order with
    a range-partitioned index, and each file meets its ``n`` predecessors by
    an equi-join on position, so no window spans all files."""
    pos = global_index(report.select("upload_id", "uploaded_at", "rows_accepted"),
                       [F.col("uploaded_at"), F.col("upload_id")], "_pos")
    back = pos.select(F.col("_pos").alias("_p"), F.col("rows_accepted").alias("_acc"))
    probes = pos.select("upload_id", "_pos",
                        F.explode(F.sequence(F.lit(1), F.lit(n))).alias("_k"))
    prev = (probes.join(back, F.col("_p") == F.col("_pos") - F.col("_k"))
            .groupBy("upload_id").agg(F.avg("_acc").alias("_m"), F.count(F.lit(1)).alias("_c")))
    j = pos.join(prev, "upload_id", "left")
    prev_mean = F.when(F.col("_c") == n, F.col("_m"))
    out = j.select("upload_id", "rows_accepted", prev_mean.alias("prev_mean"))
    drift = F.when(F.col("prev_mean") > 0,
                   (F.col("prev_mean") - F.col("rows_accepted")) * 100.0 / F.col("prev_mean"))
    return out.select("upload_id", "prev_mean", drift.alias("drift_pct"),
                      F.coalesce(drift > pct, F.lit(False)).alias("drift_warning"))


def accepted_sales_rows(verdicts: DataFrame) -> DataFrame:
    """Accepted upload rows in the sales-history schema."""
    return verdicts.where("accepted").select(
        parse_week("week_start_date").alias("week_start_date"), "sku_id", "outlet_id",
        "units_sold", "returns", "promotional_flag", "upload_id",
        F.col("uploaded_at").alias("loaded_at"))


def merge_uploads(sales: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Upsert accepted upload rows into the sales history: per (week, SKU,
    outlet) the newest report wins.  Idempotent."""
    return latest_sales_rows(sales.unionByName(accepted_sales_rows(verdicts)))
