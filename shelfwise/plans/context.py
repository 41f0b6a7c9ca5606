"""Lazily built, shared intermediate results of one tables folder.

``Datasets`` wires the operators together.  Each property is a DataFrame
built on first use and reused by later properties, so one job that needs,
say, the classified grid and the reorder plan plans each once.  Intermediates
that several steps read are computed and written when they are first used.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import calendar as cal
from shelfwise.operators import grid, masters, reorder, sales
from shelfwise.session import scratch_path
from shelfwise.sources import TableSet

# The planning date of the weekly run: the first week after the sales history.
DEFAULT_AS_OF = dt.date(2024, 12, 30)
# The festive event whose stockouts the backtest looks for, and the same
# event a year earlier.
DEFAULT_EVENT = "Festival of Lamps 2023"
DEFAULT_PRIOR_EVENT = "Festival of Lamps 2022"
# The next big event after the planning date, and the same a year earlier.
NEXT_EVENT = "Spring Colours Day 2025"
NEXT_PRIOR_EVENT = "Spring Colours Day 2024"


class Datasets:
    """Shared intermediates over the tables in ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str, *,
                 as_of: dt.date = DEFAULT_AS_OF,
                 event: str = DEFAULT_EVENT, prior_event: str = DEFAULT_PRIOR_EVENT,
                 materialize: bool = True, current_sales: DataFrame | None = None,
                 known_before: dt.date | dt.datetime | None = None):
        """``current_sales`` may be a table already kept current (for example
        by the streaming upsert); otherwise it is derived from the sales
        history, which re-reads the whole load log.  ``known_before`` leaves out
        loads that came later, to redo a decision with what was known then."""
        self.spark = spark
        self.materialize = materialize
        if current_sales is not None:
            self.__dict__["current_sales"] = current_sales
        self.tables_dir = tables_dir
        self.t = TableSet(spark, tables_dir)
        self.known_before = known_before
        self.as_of = as_of
        self.event = event
        self.prior_event = prior_event

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialise an intermediate that several steps read.

        With ``spark.checkpoint.dir`` set, the result is written there once
        as a Parquet table and read back by every consumer: its lineage is
        cut, so a lost executor never forces a recompute of the steps before
        it, and the columnar files stay small even for the mostly-zero grid.
        Without a checkpoint folder the DataFrame stays lazy.
        """
        if not self.materialize or not self.spark.sparkContext.getCheckpointDir():
            return df
        path = scratch_path(self.spark, "table")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    # ---- masters -------------------------------------------------------
    @cached_property
    def skus(self) -> DataFrame:
        return self.t.sku_master

    @cached_property
    def skus_loaded(self) -> DataFrame:
        return masters.load_sku_master(self.t.sku_master)

    @cached_property
    def outlets(self) -> DataFrame:
        return self.t.outlet_master

    @cached_property
    def inventory(self) -> DataFrame:
        return masters.load_inventory(self.t.stock_snapshot, self.t.sku_master)

    # ---- sales and grid ------------------------------------------------
    @cached_property
    def sales_log(self) -> DataFrame:
        """All loads of sales that count."""
        if self.known_before is None:
            return self.t.sales_history
        return sales.known_before(self.t.sales_history, self.known_before)

    @cached_property
    def current_sales(self) -> DataFrame:
        return self.keep(sales.latest_sales_rows(self.sales_log))

    def sales_since(self, days: int) -> DataFrame:
        """Current sales of the last ``days`` days before the latest week and
        that week; older loads are left out before the latest are picked."""
        if "current_sales" in self.__dict__:
            rows, pick = self.current_sales, lambda df: df
        else:
            rows, pick = self.sales_log, sales.latest_sales_rows
        last = rows.agg(F.max("week_start_date")).scalar()
        return pick(rows.where(F.col("week_start_date") >= F.date_sub(last, days)))

    @cached_property
    def weeks(self) -> DataFrame:
        # The week is part of the key, so superseded loads have no others.
        return self.keep(sales.sales_weeks(self.sales_log))

    @cached_property
    def festive_weeks(self) -> DataFrame:
        return cal.festive_week_map(self.t.calendar_events, self.weeks)

    @cached_property
    def promo_weeks(self) -> DataFrame:
        return cal.promo_weeks(self.t.promotions, self.weeks)

    @cached_property
    def low_stock(self) -> DataFrame:
        return grid.low_stock_skus(self.t.stock_snapshot, self.t.sku_master)

    @cached_property
    def special_weeks(self) -> DataFrame:
        return (self.festive_weeks.select("week_start_date")
                .unionByName(self.promo_weeks.select("week_start_date")))

    @cached_property
    def classified(self) -> DataFrame:
        return grid.classify_sales(self.current_sales, self.t.sku_master, self.outlets,
                                   self.t.stock_snapshot, self.special_weeks)

    @cached_property
    def rollup(self) -> DataFrame:
        """The grid rolled up to (SKU, week): what the forecast and segment
        steps read.  It comes from the same labels but not from the grid's cells, which
        grow with SKUs x outlets."""
        return self.keep(grid.fast_rollup(self.grid_parts))

    @cached_property
    def kept_outlets(self) -> DataFrame:
        return self.keep(grid.fast_kept_outlets(self.grid_parts))

    @cached_property
    def label_counts(self) -> DataFrame:
        """Rows per label and week of the grid, read several times by the
        quality reports."""
        return self.keep(grid.label_counts(self.grid_parts))

    @cached_property
    def grid_parts(self) -> dict:
        return grid.classifier_parts(self.current_sales, self.t.sku_master, self.outlets,
                                     self.t.stock_snapshot, self.special_weeks)

    # ---- published forecasts and planning --------------------------------
    @cached_property
    def latest_run(self) -> DataFrame:
        return reorder.latest_run(self.t.forecast_runs)

    @cached_property
    def vectors(self) -> DataFrame:
        return reorder.forecast_vectors(self.latest_run)

    @cached_property
    def context(self) -> DataFrame:
        return reorder.planning_context(self.latest_run, self.t.calendar_events)

    @cached_property
    def usable(self) -> DataFrame:
        return reorder.usable_batch_stock(self.t.batch_receipts, self.skus_loaded, self.context)

    @cached_property
    def available(self) -> DataFrame:
        return reorder.available_stock(self.inventory, self.usable)

    @cached_property
    def plan_full(self) -> DataFrame:
        return self.keep(reorder.reorder_plan(self.vectors, self.available, self.skus_loaded,
                                              self.context))

    @cached_property
    def plan(self) -> DataFrame:
        return reorder.assert_within_shelf_cap(self.plan_full).select(*reorder.PLAN_COLUMNS)
