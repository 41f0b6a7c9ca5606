"""Boundary cases of the planning rules on small frames built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.ranking import global_index
from shelfwise.operators import accuracy, reorder, supply, uploads

TODAY = dt.date(2024, 12, 30)


def _plan(spark, weeks, available, moq=6, shelf=365, lead=7, mape=8.0, festive=False,
          expiry=None):
    vec = spark.createDataFrame([("S1", [int(x) for x in weeks], float(sum(weeks)), mape)],
                                "sku_id string, fcast array<bigint>, f_total double, mape double")
    vec = vec.withColumn("f_total", F.col("f_total").cast("long"))
    avail = spark.createDataFrame([("S1", available, available, expiry)],
                                  "sku_id string, available bigint, usable_qty bigint, earliest_expiry date")
    skus = spark.createDataFrame(
        [("S1", "Soap", "personal_care", Decimal("10.00"), Decimal("6.00"), shelf, moq, lead)],
        "sku_id string, product_name string, category string, unit_price decimal(12,2), "
        "cost_price decimal(12,2), shelf_life_days int, moq_from_supplier int, supplier_lead_time_days int")
    ctx = spark.createDataFrame([(TODAY, 1 if festive else 0, festive)],
                                "today date, events_in_window bigint, is_festive boolean")
    return reorder.reorder_plan(vec, avail, skus, ctx).collect()[0]


def test_order_with_low_error(spark):
    r = _plan(spark, [100] * 6, 80, mape=8.0)
    assert (r.safety_stock, r.raw_reorder_qty, r.final_reorder_qty) == (50, 670, 672)


def test_order_with_high_error(spark):
    r = _plan(spark, [100] * 6, 80, mape=25.0)
    assert (r.safety_stock, r.raw_reorder_qty, r.final_reorder_qty) == (200, 820, 822)


def test_shelf_life_cap_and_flags(spark):
    r = _plan(spark, [100] * 6, 80, moq=24, shelf=21)
    assert r.shelf_life_max == 300 and r.final_reorder_qty == 288
    assert r.flags == ["STOCKOUT_RISK", "SHELF_LIFE_CONSTRAINED", "PERISHABLE"]
    assert r.final_reorder_qty % 24 == 0 and r.final_reorder_qty <= r.shelf_life_max


def test_stockout_and_sell_through_weeks(spark):
    r = _plan(spark, [100] * 6, 200)
    assert r.stockout_week == 3 and r.weeks_to_sell == 2


def test_dead_stock(spark):
    r = _plan(spark, [0] * 6, 0)
    assert r.days_of_stock == 42.0 and r.final_reorder_qty == 0 and r.flags[0] == "DEAD_STOCK"


def test_demand_over_days(spark):
    df = spark.createDataFrame([([10, 20, 30, 40, 50, 70], 220, d) for d in (10, 49, 0, -3)],
                               "f array<bigint>, t bigint, d int")
    got = [r[0] for r in df.select(F.floor(reorder.demand_over_days(F.col("f"), F.col("t"),
                                                                     F.col("d")))).collect()]
    assert got == [18, 290, 0, 0]


@pytest.mark.parametrize("mape,weeks", [(9.99, 0.5), (10.0, 1.0), (20.0, 1.0), (20.01, 2.0),
                                        (None, 1.5)])
def test_safety_weeks(spark, mape, weeks):
    assert _plan(spark, [60] * 6, 1000, mape=mape).safety_weeks == weeks


def test_festive_season_raises_safety(spark):
    assert _plan(spark, [60] * 6, 1000, mape=8.0, festive=True).safety_weeks == 0.75


def test_expiry_alert(spark):
    r = _plan(spark, [10] * 6, 100, expiry=TODAY + dt.timedelta(days=3))
    assert "EXPIRY_ALERT" in r.flags


def test_rolling_mape_of_worked_example(spark):
    log = spark.createDataFrame(
        [(TODAY - dt.timedelta(weeks=i), "S1", 100, a) for i, a in enumerate([90, 110, 80, 95])],
        "week_start_date date, sku_id string, forecasted_units long, actual_units long")
    log = log.withColumn("mape_contribution", F.bround(
        F.abs(F.col("actual_units") - F.col("forecasted_units")) * 100.0
        / F.greatest(F.col("actual_units"), F.lit(1)), 4))
    r = accuracy.rolling_mape(log).collect()[0]
    assert r.rolling_mape == 12.6 and r.entries == 4 and not r.priority_retrain


def test_error_with_zero_actual(spark):
    cur = spark.createDataFrame([(TODAY, "S1", "O1", 0)],
                                "week_start_date date, sku_id string, outlet_id string, units_sold int")
    runs = spark.createDataFrame([(TODAY, "S1", TODAY, 10)],
                                 "run_date date, sku_id string, week_start_date date, forecasted_units int")
    skus = spark.createDataFrame([("S1",)], "sku_id string")
    r = accuracy.accuracy_log(runs, cur, skus).collect()[0]
    assert r.mape_contribution == 1000.0


def test_lead_time_percentile(spark):
    log = spark.createDataFrame(
        [(i, "S1", dt.date(2024, 1, 1), dt.date(2024, 1, 1) + dt.timedelta(days=d))
         for i, d in enumerate([5, 7, 8, 12])],
        "log_id long, sku_id string, order_placed_date date, actual_receipt_date date")
    skus = spark.createDataFrame([("S1", "B", 6)], "sku_id string, brand string, moq_from_supplier int")
    r = supply.sku_lead_times(log, skus).collect()[0]
    assert (r.lead_time, r.p80_lead_time) == (8.0, 9.6)
    n = supply.network_lead_time(log, skus).collect()[0]
    assert (n.avg_lead_time, n.p80_lead_time, n.festive_lead_time) == (8.0, 9.6, 12.5)


def test_expiry_status_bands(spark):
    days = [-1, 0, 13, 14, 29, 30]
    b = spark.createDataFrame(
        [("S1", f"B{i}", TODAY + dt.timedelta(days=d), 1, TODAY) for i, d in enumerate(days)],
        "sku_id string, batch_no string, expiry_date date, qty_received int, receipt_date date")
    skus = spark.createDataFrame([("S1", "p", "c")], "sku_id string, product_name string, category string")
    got = {r.batch_no: r.status for r in supply.batch_expiry_status(b, skus, TODAY).collect()}
    assert [got[f"B{i}"] for i in range(6)] == ["expired", "critical", "critical", "warning",
                                                "warning", "ok"]


@pytest.mark.parametrize("last,warn", [(85, False), (84, True)])
def test_upload_drift(spark, last, warn):
    rows = [(i, dt.datetime(2024, 11, 1 + i), a) for i, a in enumerate([100, 100, 100, 100, last])]
    rep = spark.createDataFrame(rows, "upload_id long, uploaded_at timestamp, rows_accepted long")
    got = {r.upload_id: r.drift_warning for r in uploads.drift_warnings(rep).collect()}
    assert got[4] is warn and not any(got[i] for i in range(4))


def _upload_rows(spark, rows, header="week_start_date,sku_id,outlet_id,units_sold"):
    # Made-up upload rows for the test.
    data = [(1, i + 1, "f.csv", dt.datetime(2024, 12, 1), header, w, s, o, u, 0, 0)
            for i, (w, s, o, u) in enumerate(rows)]
    return spark.createDataFrame(
        data, "upload_id long, row_no long, filename string, uploaded_at timestamp, header string, "
              "week_start_date string, sku_id string, outlet_id string, units_sold int, returns int, "
              "promotional_flag int")


def _masters(spark):
    return (spark.createDataFrame([("S1",)], "sku_id string"),
            spark.createDataFrame([("O1",)], "outlet_id string"))


def test_invalid_first_row_still_knocks_out_duplicate(spark):
    skus, outlets = _masters(spark)
    rows = _upload_rows(spark, [("2024-12-02", "S1", "O1", -5), ("2024-12-02 ", "S1", "O1", 7)])
    got = {r.row_no: r.reasons for r in uploads.validate_rows(rows, skus, outlets).collect()}
    assert got == {1: ["NEGATIVE_UNITS"], 2: ["DUPLICATE_ROWS"]}


@pytest.mark.parametrize("rows,header,error", [
    ([("2024-12-02", "S1", "O1", 1)], None, "PARSE_ERROR"),
    ([("2024-12-02", "S1", "O1", 1)], "week_start_date,sku_id,outlet_id", "MISSING_COLUMNS"),
    ([("2024-12-02", "S1", "O1", 1), ("31/11/2024", "S1", "O1", 1)],
     "week_start_date,sku_id,outlet_id,units_sold", "INVALID_DATE_FORMAT"),
])
def test_file_gates(spark, rows, header, error):
    skus, outlets = _masters(spark)
    v = uploads.validate_rows(_upload_rows(spark, rows, header), skus, outlets)
    assert {tuple(r.reasons) for r in v.collect()} == {(error,)}
    rep = uploads.file_report(v).collect()[0]
    assert rep.file_error == error and rep.rows_accepted == 0


def test_unknown_ids_are_case_and_space_sensitive(spark):
    skus, outlets = _masters(spark)
    rows = _upload_rows(spark, [("2024-12-02", "s1", "O1", 1), ("2024-12-02", "S1", "O1 ", 1),
                                ("2024-12-09", "S1", "O1", 20000)])
    got = {r.row_no: (r.reasons, r.high_units) for r in
           uploads.validate_rows(rows, skus, outlets).collect()}
    assert got == {1: (["UNKNOWN_SKU"], False), 2: (["UNKNOWN_OUTLET"], False), 3: ([], True)}


def test_global_index_matches_row_number(spark):
    n = 100_000
    df = spark.range(0, n).select((F.col("id") * 7919 % 5003).alias("v"), F.col("id"),
                                  F.concat(F.lit("sku "), F.col("id")).alias("name"))
    ranked = global_index(df, [F.col("v").desc(), F.col("id")], "pos",
                          running={"cum": F.col("v")}).toPandas().sort_values("pos")
    expect = df.toPandas().sort_values(["v", "id"], ascending=[False, True])
    assert ranked["pos"].tolist() == list(range(1, n + 1))
    assert ranked["name"].tolist() == expect["name"].tolist()
    assert ranked["cum"].tolist() == expect["v"].cumsum().tolist()


def test_datasets_accept_a_maintained_current_table(spark, sf0001):
    from shelfwise.operators.sales import latest_sales_rows
    from shelfwise.plans.context import Datasets
    from shelfwise.sources import read_table
    current = latest_sales_rows(read_table(spark, sf0001, "sales_history"))
    given = Datasets(spark, sf0001, current_sales=current)
    assert given.current_sales is current
    derived = Datasets(spark, sf0001, materialize=False)
    assert given.classified.count() == derived.classified.count()
