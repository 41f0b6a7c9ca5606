"""CSV and JSON sources and sinks round-trip exactly."""

from __future__ import annotations

import tempfile
from pathlib import Path

from shelfwise.plans import planning_jobs
from shelfwise.sources import read_table
from shelfwise.sources.files import explode_map, read_csv, read_json, write_csv, write_json


def _rows(df):
    # CSV does not keep empty text apart from missing text; both read as null.
    return sorted(tuple(None if v == "" else v for v in r) for r in df.collect())


def test_csv_round_trip_of_a_master(spark, sf0001):
    out = str(Path(tempfile.mkdtemp(prefix="csv-")) / "skus")
    skus = read_table(spark, sf0001, "sku_master")
    write_csv(skus, out)
    assert _rows(read_csv(spark, out, "sku_master")) == _rows(skus)


def test_csv_keeps_quoted_lists(spark, sf0001):
    out = str(Path(tempfile.mkdtemp(prefix="csv-")) / "promos")
    promos = read_table(spark, sf0001, "promotions")
    write_csv(promos, out)
    assert _rows(read_csv(spark, out, "promotions")) == _rows(promos)


def test_plan_export_joins_flags(spark, sf0001):
    out = str(Path(tempfile.mkdtemp(prefix="csv-")) / "plan")
    plan = planning_jobs.reorder_plan(spark, sf0001)
    write_csv(plan, out)
    back = spark.read.option("header", True).csv(out)
    want = {r.sku_id: "|".join(r.flags) for r in plan.collect()}
    assert {r.sku_id: r.flags for r in back.collect()} == want


def test_json_round_trip_of_a_nested_report(spark, sf0001):
    out = str(Path(tempfile.mkdtemp(prefix="json-")) / "report")
    report = planning_jobs.weekly_report(spark, sf0001)
    write_json(report, out)
    back = read_json(spark, out, report.schema, multi_line=False)
    assert back.collect() == report.collect()


def test_map_column_explodes_to_rows(spark):
    doc = spark.createDataFrame([("r1", {"S1": 12.5, "S2": 40.0})],
                                "report string, per_sku map<string,double>")
    rows = explode_map(doc, "per_sku", "sku_id", "mape").orderBy("sku_id").collect()
    assert [(r.sku_id, r.mape) for r in rows] == [("S1", 12.5), ("S2", 40.0)]
