"""Masters, order lines and the weekly report after edits, uploads and reruns."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.operators import masters
from shelfwise.plans import outlet_jobs, planning_jobs, supply_jobs, upload_jobs
from shelfwise.sources import SCHEMAS
from shelfwise.sources.stored_tables import StoredTable


def table(spark, name, *rows):
    """Rows of an input table from keyword values; the rest is null."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def sku(code, store="S", **values):
    return {"sku_id": code, "store_id": store, "product_name": code, "brand": "B", "is_active": True, **values}


def test_last_uploaded_row_wins(spark):
    header = "sku_code,product_name,brand,category"
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    master = table(spark, "sku_master", sku("A", hsn_code="1"), sku("B"), sku("C"))

    def row(upload_id, row_no, at, code, name, header=header):
        return {"upload_id": upload_id, "row_no": row_no, "uploaded_at": at, "header": header, "store_id": "S",
                "sku_id": code, "product_name": name}

    upload = table(spark, "sku_upload_rows", row(9, 1, t1, "A", "first file"), row(1, 1, t2, "A", "early row"),
                   row(1, 2, t2, " A ", "last row"), row(1, 3, t2, "NEW", "new"), row(1, 4, t2, " ", "blank"),
                   row(2, 1, t2, "B", "no brand column", "sku_id,product_name,category"))
    merged = {r.sku_id: r for r in masters.upsert_skus(master, upload).collect()}
    assert {c: r.product_name for c, r in merged.items()} == {"A": "last row", "B": "B", "C": "C", "NEW": "new"}
    assert merged["A"].hsn_code is None and merged["NEW"].is_active  # the whole row is replaced


def test_edits_apply_in_order(spark):
    master = table(spark, "sku_master", sku("A", hsn_code="1", unit_price=Decimal("5.00")), sku("B"), sku("C"), sku("D"))

    def edit(edit_no, action, code, store="S", **values):
        return {"edit_no": edit_no, "action": action, "sku_id": code, "store_id": store,
                "fields": list(values) if action == "patch" else None, **values}

    edits = table(
        spark, "sku_edits",
        edit(1, "patch", "A", product_name="one", hsn_code=""), edit(2, "patch", "A ", product_name="two"),
        edit(3, "patch", "A", unit_price=None), edit(4, "patch", "A", "OTHER", product_name="other store"),
        edit(5, "insert", " N ", product_name="new", shelf_life_days=0), edit(6, "insert", "N", product_name="again"),
        edit(7, "patch", "N", brand="late"), edit(8, "insert", " "), edit(9, "insert", "B", product_name="exists"),
        edit(10, "delete", "C"), edit(11, "patch", "C", brand="gone"), edit(12, "insert", "C", product_name="back"),
        edit(13, "delete", "D"), edit(14, "delete", "B", "OTHER"), edit(15, "patch", "?", brand="unknown"))
    rows = {r.sku_id: r for r in masters.edit_skus(master, edits).collect()}
    assert {c: (r.product_name, r.brand) for c, r in rows.items()} == {
        "A": ("two", "B"), "B": ("B", "B"), "C": ("back", None), "N": ("new", "late")}
    assert rows["A"].hsn_code is None and rows["A"].unit_price is None
    assert (rows["N"].shelf_life_days, rows["N"].moq_from_supplier, rows["N"].supplier_lead_time_days) == (365, 6, 7)
    assert masters.edit_skus(master, edits, []).count() == 4
    assert masters.edit_skus(master, edits, ["OTHER"]).count() == 4


def test_order_lines_are_appended_once(spark, sf001, tmp_path):
    store = str(tmp_path)
    orders = supply_jobs.purchase_order_drafts(spark, sf001, store_dir=store).collect()
    log = supply_jobs.order_log(spark, store)
    assert sum(r.item_count for r in orders) == log.read().count() > 0
    assert {r.po_number for r in orders} == {r.po_number for r in log.read().collect()}
    assert supply_jobs.purchase_order_drafts(spark, sf001, store_dir=store).count() == 0
    for job in (supply_jobs.approve_order_lines, supply_jobs.po_status_events):
        before = log.read().count()
        added = job(spark, sf001, store_dir=store).count()
        assert added > 0 and log.read().count() == before + added
        assert job(spark, sf001, store_dir=store).count() == 0
    # No number is taken by two kinds of order.
    taken = log.read().where("created_date = '2024-12-30' and store_id = 'ST-00-01'").groupBy("po_number").agg(
        F.count_distinct(F.col("supplier_name").isNull()).alias("kinds"))
    assert taken.where("kinds > 1").count() == 0
    current = supply_jobs.po_status_merge(spark, sf001, store_dir=store)
    assert current.groupBy("store_id", "po_number", "sku_id").count().where("count > 1").count() == 0


def test_masters_and_sales_get_new_versions(spark, sf0001, tmp_path):
    store = str(tmp_path)
    filled = {r.sku_id: r.supplier_name for r in outlet_jobs.tax_field_backfill(spark, sf0001, store_dir=store).collect()}
    master = StoredTable(spark, f"{store}/sku_master", SCHEMAS["sku_master"])
    assert {r.sku_id: r.supplier_name for r in master.read().collect()} == filled
    assert outlet_jobs.sku_master_edits(spark, sf0001, store_dir=store).columns == SCHEMAS["sku_master"].names
    assert master.version() == 2 and master.read(version=1).count() == len(filled)
    first = upload_jobs.sales_upload_merge(spark, sf0001, store_dir=store)
    again = upload_jobs.sales_upload_merge(spark, sf0001, store_dir=store)
    assert sorted(map(str, first.collect())) == sorted(map(str, again.collect()))


def test_weekly_report_has_every_section_in_full(spark, sf001):
    rows = planning_jobs.weekly_report(spark, sf001).collect()
    sections = {}
    for r in sorted(rows, key=lambda r: r.position):
        sections.setdefault(r.section, []).append(json.loads(r.entry))
        assert r.position == len(sections[r.section])
    for name, job in (("summary", planning_jobs.executive_summary), ("urgent_orders", planning_jobs.urgent_orders),
                      ("overstock_alerts", planning_jobs.overstock_alerts),
                      ("expiry_alerts", planning_jobs.expiry_alerts), ("reorder_list", planning_jobs.reorder_list)):
        want = job(spark, sf001).collect()
        assert len(sections.get(name, [])) == len(want)
        if "sku_id" in want[0]:
            assert {e["sku_id"] for e in sections[name]} == {r.sku_id for r in want}
    assert len({r.report_date for r in rows}) == 1
