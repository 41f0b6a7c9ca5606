"""Maintained tables: changes appear whole, touch only their parts and can be
repeated; the streams that use them survive restarts and late rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import sales
from shelfwise.plans import accuracy_jobs
from shelfwise.sources import read_table
from shelfwise.sources.attempts import committed_attempts
from shelfwise.sources.stored_tables import StoredTable
from shelfwise.streaming import jobs

SCHEMA = "day date, id int, note string"


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def day(n):
    return dt.date(2024, 1, n)


def test_only_touched_parts_are_rewritten(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"), SCHEMA, "day")
    assert table.read().count() == 0 and table.mark() == -1
    table.replace(spark.createDataFrame([(day(1), 1, "a"), (day(2), 2, "a"), (None, 3, None)], SCHEMA))
    before = table.parts()
    table.replace(spark.createDataFrame([(day(2), 2, "b"), (day(2), 4, "b")], SCHEMA), mark=7)
    after = table.parts()
    assert {p for p in after if after[p] != before[p]} == {"2024-01-02"}
    assert rows_of(table.read([day(2)])) == [(day(2), 2, "b"), (day(2), 4, "b")]
    assert table.parts_of(table.read().where("day is null")) == ["none"] and "none" in after
    # A reader that opened the table elsewhere sees the same, and old versions stay.
    other = StoredTable(spark, str(tmp_path / "t"), SCHEMA, "day")
    assert other.read().count() == 4 and other.mark() == 7
    assert rows_of(other.read([day(2)], version=1)) == [(day(2), 2, "a")]
    table.replace(spark.createDataFrame([], SCHEMA), parts=[day(2)])
    assert other.read().count() == 2 and other.mark() == 7


def test_a_failed_write_leaves_the_old_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"), SCHEMA)
    table.replace(spark.createDataFrame([(day(1), 1, "a")], SCHEMA))
    broken = spark.createDataFrame([(day(1), 1, "b")], SCHEMA).withColumn("note", F.raise_error(F.lit("stopped")))
    with pytest.raises(Exception, match="stopped"):
        table.replace(broken)
    assert rows_of(table.read()) == [(day(1), 1, "a")]
    assert rows_of(table.replace(spark.createDataFrame([(day(1), 1, "c")], SCHEMA))) == [(day(1), 1, "c")]


def test_rows_are_appended_once(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"), SCHEMA, "day")
    first = spark.createDataFrame([(day(1), 1, "a"), (day(1), 1, "a"), (day(1), None, "n")], SCHEMA)
    assert table.append_new(first, ["day", "id"]).count() == 2
    assert table.append_new(first, ["day", "id"]).count() == 0
    more = table.append_new(spark.createDataFrame([(day(1), 1, "x"), (day(1), 2, "b")], SCHEMA), ["day", "id"])
    assert rows_of(more) == [(day(1), 2, "b")]
    assert sorted(r.note for r in table.read().collect()) == ["a", "b", "n"]


def landed(spark, df, order, n, folder):
    """Write ``df`` as ``n`` files that arrive in ``order``."""
    bounds = df.select(F.percentile_approx(F.unix_seconds(order), [i / n for i in range(1, n)])).first()[0]
    slot = sum((F.unix_seconds(order) > b).cast("int") for b in bounds)
    for i in range(n):
        df.where(slot == i).coalesce(1).write.mode("append").parquet(folder)


def test_sales_by_week_over_many_micro_batches(spark, sf0001, tmp_path):
    history = read_table(spark, sf0001, "sales_history").where("week_start_date >= '2024-10-01'")
    landed(spark, history, "loaded_at", 6, str(tmp_path / "in"))
    stream = jobs.read_stream(spark, str(tmp_path / "in"), "sales_history", max_files=1)
    runs, skus = read_table(spark, sf0001, "forecast_runs"), read_table(spark, sf0001, "sku_master")
    log = jobs.weekly_actuals_stream(spark, stream, runs, skus, str(tmp_path / "work"))
    table = jobs.current_sales_table(spark, str(tmp_path / "work"))
    assert rows_of(table.read().select(*sales.SALES_COLUMNS)) == rows_of(sales.latest_sales_rows(history))
    assert rows_of(log) == rows_of(jobs.accuracy.accuracy_log(runs, table.read(), skus))
    # Each week lies in one folder, and a micro-batch leaves most weeks alone.
    versions = [table.parts(v) for v in range(1, table.version() + 1)]
    assert len(versions) == 6 and all(len(folders) == 1 for folders in versions[-1].values())
    kept = [sum(new.get(w) == old[w] for w in old) / len(old) for old, new in zip(versions, versions[1:])]
    assert max(kept) > 0.5


def test_live_stock_emits_changed_skus_and_counts_late_scans_once(spark, tmp_path):
    """Made-up scans: one is re-sent after a restart, one comes a month late."""
    skus = spark.createDataFrame([("A", "S", 10), ("B", "S", 10)], "sku_id string, store_id string, shelf_life_days int")
    stock = spark.createDataFrame([("A", 5, day(1)), ("B", 7, None), ("C", 1, None)],
                                  "sku_id string, warehouse_stock int, last_receipt_date date")
    schema = ("scan_id long, sku_code string, qty_received int, batch_expiry date, scanned_at timestamp, "
              "store_id string, received_at timestamp")

    def arrive(*scans):
        rows = [(i, sku, n, None, dt.datetime(2024, 1, d), "S", dt.datetime(2024, 3, 1)) for i, sku, n, d in scans]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = jobs.read_stream(spark, str(tmp_path / "in"), "scans", max_files=1)
        found = jobs.live_stock(spark, stream, skus, stock, str(tmp_path / "work"))
        return {r.sku_id: (r.warehouse_stock, r.last_receipt_date, r.scanned_units) for r in found.collect()}

    assert arrive((1, "A", 10, 20), (2, "A", None, 21), (3, "?", 4, 21))["A"] == (16, day(21), 11)
    last = arrive((1, "A", 10, 20), (4, "B", 3, 2), (4, "B", 3, 2))
    assert last == {"A": (16, day(21), 11), "B": (10, day(2), 3), "C": (1, None, 0)}
    updates = [{r.sku_id: r.warehouse_stock for r in spark.read.parquet(p).collect()}
               for p in committed_attempts(spark, str(tmp_path / "work/stock_updates/batch_id=*/attempt=*"))]
    assert updates == [{"A": 16}, {"B": 10}]


def test_logging_again_adds_nothing(spark, sf0001, tmp_path):
    first = accuracy_jobs.weekly_actuals_log(spark, sf0001, store_dir=str(tmp_path))
    assert first.count() > 0
    assert accuracy_jobs.weekly_actuals_log(spark, sf0001, store_dir=str(tmp_path)).count() == 0
