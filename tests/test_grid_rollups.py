"""Rollups computed without the grid equal those of the full grid."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual

from shelfwise.operators import grid
from shelfwise.plans.context import Datasets


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rollups_equal_those_of_the_full_grid(spark, data_dir, folder):
    data = Datasets(spark, str(data_dir / folder))
    cells = data.keep(data.classified)
    direct = Datasets(spark, str(data_dir / folder), current_sales=data.current_sales)
    used = "has_kept or has_usable"
    assertDataFrameEqual(direct.rollup.where(used), grid.rollup_by_sku_week(cells)
                         .select(*direct.rollup.columns).where(used))
    assertDataFrameEqual(direct.kept_outlets.select("sku_id", "outlets", "kirana_outlets"),
                         grid.kept_outlets(cells, data.outlets))
    label = F.col("row_classification")
    assertDataFrameEqual(
        direct.label_counts.select("week_start_date", "observed_rows", *grid.LABELS),
        cells.groupBy("week_start_date").agg(
            F.count_if("was_observed").alias("observed_rows"),
            *[F.count_if(label == name).alias(name) for name in grid.LABELS]))


def test_unsold_pairs_are_made_where_they_are_used(spark):
    """Far more pairs never sold than did, so no plan may shuffle them."""
    current = spark.createDataFrame([(f"S{i % 7}", f"O{i}") for i in range(70)], "sku_id string, outlet_id string")
    pairs = grid._unsold_pairs(current, current.select("sku_id").distinct(), current.select("outlet_id").distinct())
    found = {tuple(r) for r in pairs.select("sku_id", "outlet_id").collect()}
    assert pairs.count() == len(found) == 7 * 70 - 70
    assert not found & {tuple(r) for r in current.collect()}
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("BroadcastNestedLoopJoin")]


def test_sales_move_once_to_their_pairs(spark):
    start = dt.date(2024, 1, 1)
    rows = [(start + dt.timedelta(weeks=i), "S", f"O{i % 2}", i % 3) for i in range(70)] + [(start, None, "O1", 1)]
    current = spark.createDataFrame(rows, "week_start_date date, sku_id string, outlet_id string, units_sold int")
    pairs = grid._sold_pairs(current, grid._week_index(current).cache(), 2)
    for row in pairs.collect():
        weeks = [i for i in range(70) if row.observed_bits[i // 64] >> i % 64 & 1]
        assert weeks == list(range(int(row.outlet_id[1]), 70, 2))
        assert row.weeks_sold == sum(i % 3 > 0 for i in weeks)
    plan = pairs._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Aggregate(keys=[sku_id") == 2  # before and after the one shuffle
    assert "SortMergeJoin" not in plan


def test_later_steps_do_not_read_the_grid(spark, data_dir, monkeypatch):
    data = Datasets(spark, str(data_dir / "sf0.001"))
    assert data.classified.columns
    for name in ("rollup_by_sku_week", "kept_outlets"):
        monkeypatch.delattr(grid, name)
    assert data.rollup.count() > 0 and data.kept_outlets.count() > 0
