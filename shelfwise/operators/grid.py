"""Dense sales grid and zero classification.

A missing sales row can mean "sold nothing", "did not report" or "had no
stock".  The classifier densifies sales to every (week, SKU, outlet) and
labels each cell so that forecasting can tell real zeros from gaps.

Scale design: the grid has weeks x SKUs x outlets rows and is mostly
filler, so it is never shuffled.  Everything the labels need is computed
from sparse sales at a coarser grain first:

* per (SKU, outlet) pair: a map week -> reported values, and weeks sold;
* per outlet: the weeks in which it reported non-zero units, and how many
  were positive;
* per SKU: low-stock flag and category; per outlet: channel;
* per week: festive or promotion week (a small broadcast array).

The pairs are crossed with one broadcast row holding the sorted week array
and exploded inside the task, so grid rows are generated and labelled in one
whole-stage-codegen pipeline.  Pairs that never sold are made there too.  Aggregates over
the grid (reports, series) then shuffle only their partial results.

Forecasts and segments need no cells of pairs that never sold, unless the
SKU is low on stock.  Their rollups start from the pairs in the sales, and
count active outlets per week for the SKUs that are low on stock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.sales import units, week_array
from shelfwise.session import reuse, shuffle_partitions

OBSERVED = "observed"
TRUE_ZERO = "true_zero"
MISSING = "missing_data"
STOCKOUT = "stockout_gap"
UNCERTAIN = "uncertain_excluded"
LABELS = [OBSERVED, TRUE_ZERO, MISSING, STOCKOUT, UNCERTAIN]

# Categories a medical outlet stocks as a matter of course: a zero there is real.
MEDICAL_CATEGORIES = ["pharmaceutical", "healthcare", "personal_care"]


def low_stock_skus(stock: DataFrame, skus: DataFrame, default_threshold: int = 20) -> DataFrame:
    """Snapshot rows whose warehouse stock is below the SKU's MOQ.

    The threshold is the MOQ when above 0, else ``default_threshold`` (also
    for SKUs missing from the master).
    """
    moq = F.col("m.moq_from_supplier")
    threshold = F.when(moq > 0, moq).otherwise(F.lit(default_threshold)).cast("int")
    return (stock.alias("s")
            .join(skus.select("sku_id", "moq_from_supplier").alias("m"),
                  F.col("s.sku_id") == F.col("m.sku_id"), "left")
            .select(F.col("s.sku_id").alias("sku_id"), F.col("s.warehouse_stock"),
                    threshold.alias("threshold"))
            .where(F.col("warehouse_stock") < F.col("threshold")))


def _week_index(current: DataFrame) -> DataFrame:
    """Distinct weeks with a 0-based position.  One row per week (bounded by
    the calendar span), so the global window is small."""
    weeks = current.select("week_start_date").distinct()
    return weeks.withColumn(
        "idx", (F.row_number().over(Window.orderBy("week_start_date")) - 1).cast("int"))


def _week_row(index: DataFrame) -> DataFrame:
    """One broadcastable row: the sorted week array and the bitmask width."""
    return index.agg(F.sort_array(F.collect_list("week_start_date")).alias("weeks"),
                     F.ceil(F.count(F.lit(1)) / 64).cast("int").alias("nwords"))


def _bits(keyed: DataFrame, keys: list[str], name: str, width: DataFrame) -> DataFrame:
    """Per key, the set of week positions ``idx`` as an array of 64-bit words."""
    words = (keyed.groupBy(*keys, F.expr("CAST(idx div 64 AS INT)").alias("w"))
             .agg(F.bit_or(F.expr("shiftleft(1L, idx % 64)")).alias("b")))
    per = words.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("w", "b"))).alias("m"))
    full = F.transform(F.sequence(F.lit(0), F.col("nwords") - 1),
                       lambda j: F.coalesce(F.col("m")[j], F.lit(0).cast("long")))
    return per.crossJoin(F.broadcast(width.select("nwords"))).select(*keys, full.alias(name))


def _global_bits(keyed: DataFrame, name: str, width: DataFrame) -> DataFrame:
    """One row: the set of week positions ``idx`` of all rows, as words
    (all zero when there are no rows)."""
    words = (keyed.groupBy(F.expr("CAST(idx div 64 AS INT)").alias("w"))
             .agg(F.bit_or(F.expr("shiftleft(1L, idx % 64)")).alias("b")))
    one = words.agg(F.map_from_entries(F.collect_list(F.struct("w", "b"))).alias("m"))
    full = F.transform(F.sequence(F.lit(0), F.col("nwords") - 1),
                       lambda j: F.coalesce(F.col("m")[j], F.lit(0).cast("long")))
    return one.crossJoin(width.select("nwords")).select(full.alias(name))


def _has_bit(words: str, idx: str = "idx"):
    """Whether week position ``idx`` is set in the word array ``words``."""
    return F.coalesce(F.expr(f"(shiftright(element_at({words}, CAST({idx} div 64 AS INT) + 1), "
                             f"{idx} % 64) & 1) = 1"), F.lit(False))


def _sku_side(current, skus, stock):
    """Per SKU of current sales: category and low-stock flag."""
    low = low_stock_skus(stock, skus).select("sku_id").distinct().withColumn("is_low", F.lit(True))
    categories = skus.groupBy("sku_id").agg(F.min("category").alias("category"))
    return (current.select("sku_id").distinct()
            .join(categories, "sku_id", "left")
            .join(low, "sku_id", "left")
            .select("sku_id", "category", F.coalesce("is_low", F.lit(False)).alias("is_low")))


def _outlet_side(current, outlets, index, width):
    """Per outlet of current sales: weeks reported, active weeks (bitmask;
    null without any) and channel."""
    per_week = reuse(current.groupBy("outlet_id", "week_start_date")
                     .agg(F.sum(units()).alias("total"))
                     .join(F.broadcast(index), "week_start_date"))
    active = _bits(per_week.where(F.col("total") != 0), ["outlet_id"], "active_bits", width)
    reported = per_week.groupBy("outlet_id").agg(F.count_if(F.col("total") > 0).alias("weeks_reported"))
    channels = outlets.groupBy("outlet_id").agg(F.min("channel").alias("channel"))
    return reported.join(active, "outlet_id", "left").join(channels, "outlet_id", "left")


def _sold_pairs(current, index, n_words: int):
    """Per (SKU, outlet) in current sales: observed weeks (bitmask) and the
    number of weeks with units > 0."""
    cells = (current.select("sku_id", "outlet_id", "week_start_date", "units_sold")
             .where("sku_id is not null and outlet_id is not null")
             .join(F.broadcast(index), "week_start_date"))
    # Weeks need few words, so one aggregation makes them all and sales move once.
    bit = F.expr("shiftleft(1L, idx % 64)")
    words = [F.coalesce(F.bit_or(F.when(F.expr("CAST(idx div 64 AS INT)") == i, bit)), F.lit(0).cast("long"))
             for i in range(n_words)]
    return cells.groupBy("sku_id", "outlet_id").agg(
        F.array(*words).alias("observed_bits"), F.count_if(units() > 0).alias("weeks_sold"))


def pair_cells(current: DataFrame) -> DataFrame:
    """Per (SKU, outlet): the number of weeks with units > 0."""
    return current.groupBy("sku_id", "outlet_id").agg(F.count_if(units() > 0).alias("weeks_sold"))


def outlet_activity(current: DataFrame) -> DataFrame:
    """Per outlet: weeks whose units over all SKUs are non-zero, and the
    number of weeks whose units are positive (weeks reported)."""
    per_week = (current.groupBy("outlet_id", "week_start_date")
                .agg(F.sum(units()).alias("total")))
    return (per_week.groupBy("outlet_id")
            .agg(F.collect_list(F.when(F.col("total") != 0, F.col("week_start_date")))
                 .alias("active_weeks"),
                 F.count_if(F.col("total") > 0).alias("weeks_reported")))


def sell_frequency(current: DataFrame) -> DataFrame:
    """Per grid (outlet, SKU) pair: weeks sold over weeks the outlet reported."""
    skus = current.select("sku_id").distinct()
    reported = reuse(outlet_activity(current).select("outlet_id", "weeks_reported"))
    sold = pair_cells(current).where(F.col("sku_id").isNotNull()).join(reported, "outlet_id")
    unsold = _unsold_pairs(current, skus, reported).withColumn("weeks_sold", F.lit(0).cast("long"))
    return (sold.unionByName(unsold)
            .select("outlet_id", "sku_id",
                    F.col("weeks_sold").cast("long").alias("weeks_sold"),
                    F.col("weeks_reported").cast("long").alias("weeks_reported"),
                    _frequency("weeks_sold", "weeks_reported").alias("sell_frequency")))


def _unsold_pairs(current: DataFrame, skus: DataFrame, outlets: DataFrame) -> DataFrame:
    """``skus`` crossed with ``outlets``, less the pairs in current sales.

    There are far more such pairs than sales.  Each SKU knows its outlets as a bitmask,
    so the pairs are made inside the tasks and neither shuffled nor stored.
    """
    order = Window.orderBy("outlet_id")  # one row per outlet, a few columns
    numbered = reuse(outlets.withColumn("_outlet", (F.row_number().over(order) - 1).cast("int")))
    width = numbered.agg(F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / 64)).cast("int").alias("nwords"))
    sold = (current.select("sku_id", "outlet_id").distinct()
            .join(F.broadcast(numbered.select("outlet_id", F.col("_outlet").alias("idx"))), "outlet_id"))
    known = reuse(skus.join(_bits(sold, ["sku_id"], "_sold", width), "sku_id", "left"))
    return (known.repartition(4 * shuffle_partitions(current.sparkSession)).crossJoin(F.broadcast(numbered))
            .where(~_has_bit("_sold", "_outlet")).drop("_sold", "_outlet"))


def _frequency(sold, reported):
    return (F.when(F.col(reported) > 0,
                   F.coalesce(F.col(sold), F.lit(0)).cast("double") / F.col(reported))
            .otherwise(F.lit(0.0)))


GRID_COLUMNS = ["week_start_date", "sku_id", "outlet_id", "units_sold", "returns",
                "promotional_flag", "was_observed"]


def _grid_parts(current: DataFrame, pairs: DataFrame, index: DataFrame, row: DataFrame,
                unsold: DataFrame | None = None):
    """The grid of ``pairs`` (those in sales) and ``unsold`` ones as two parts.

    Observed cells are the sales rows themselves; unobserved cells are
    generated per pair with ``posexplode`` over the broadcast week array,
    keeping positions whose bit is not set in the pair's observed bitmask.
    Generated rows carry only scalars and a few 64-bit words, and every
    per-row test is an O(1) bit test in generated code.
    """
    attrs = [c for c in pairs.columns if c not in ("sku_id", "outlet_id")]
    observed = (current.join(F.broadcast(index), "week_start_date")
                .join(pairs, ["sku_id", "outlet_id"])
                .select("week_start_date", "sku_id", "outlet_id",
                        units().cast("int").alias("units_sold"),
                        units("returns").cast("int").alias("returns"),
                        units("promotional_flag").cast("int").alias("promotional_flag"),
                        F.lit(True).alias("was_observed"), "idx", *attrs))
    n = shuffle_partitions(pairs.sparkSession)

    def cells(some: DataFrame) -> DataFrame:
        return (some.crossJoin(F.broadcast(row))
                .select("sku_id", "outlet_id", *attrs, *[c for c in row.columns if c != "weeks"],
                        F.posexplode("weeks").alias("idx", "week_start_date"))
                .where(~_has_bit("observed_bits"))
                .select("week_start_date", "sku_id", "outlet_id",
                        F.lit(0).alias("units_sold"), F.lit(0).alias("returns"),
                        F.lit(0).alias("promotional_flag"), F.lit(False).alias("was_observed"),
                        "idx", *attrs, *[c for c in row.columns if c not in ("weeks", "nwords")]))

    empty = cells(pairs.repartition(n, "sku_id", "outlet_id"))
    if unsold is not None:
        nothing = F.lit(None).cast("array<long>").alias("observed_bits")
        empty = empty.unionByName(cells(unsold.select("*", nothing)))
    return observed, empty


def dense_grid(current: DataFrame) -> DataFrame:
    """Every (week, SKU, outlet) of the weeks, SKUs and outlets seen in sales.

    Reported cells keep their values (nulls as 0) and ``was_observed`` true;
    the rest are zeros with ``was_observed`` false.
    """
    index = reuse(_week_index(current))
    row = reuse(_week_row(index))
    cells = current.select("sku_id", "outlet_id", "week_start_date").join(
        F.broadcast(index), "week_start_date")
    pairs = reuse(_bits(cells, ["sku_id", "outlet_id"], "observed_bits", row))
    unsold = _unsold_pairs(current, current.select("sku_id").distinct(), current.select("outlet_id").distinct())
    observed, empty = _grid_parts(current, pairs, index, row, unsold)
    return observed.select(*GRID_COLUMNS).unionByName(empty.select(*GRID_COLUMNS))


def non_reporting_outlet_weeks(current: DataFrame) -> DataFrame:
    """(outlet, week) pairs of the cross product whose units sum to 0."""
    act = outlet_activity(current).select("outlet_id", "active_weeks")
    weeks = week_array(current.select("week_start_date").distinct())
    quiet = F.array_except("weeks", "active_weeks")
    return (act.crossJoin(F.broadcast(weeks))
            .select("outlet_id", F.explode(quiet).alias("week_start_date")))


def classify_sales(current: DataFrame, skus: DataFrame, outlets: DataFrame,
                   stock: DataFrame, special_weeks: DataFrame,
                   medical_categories: list[str] | None = None) -> DataFrame:
    """Label every grid cell; the first matching rule wins.

    1 observed with units > 0: observed; 2 outlet-week non-reporting:
    missing_data; 3 low-stock SKU with 0 units: stockout_gap; 4 sell
    frequency > 0.6: true_zero; 5 frequency < 0.2: missing_data; 6 festive
    or promotion week: true_zero; 7 kirana or informal outlet: missing_data;
    8 supermarket or modern trade: true_zero; 9 medical: true_zero for
    medical categories, else missing_data; 10 otherwise uncertain_excluded.

    ``special_weeks`` holds the festive and promotion weeks
    (``week_start_date``).
    """
    parts = classifier_parts(current, skus, outlets, stock, special_weeks, medical_categories,
                             every_pair=True)
    observed, empty, label = parts["observed"], parts["empty"], parts["label"]
    cols = [*GRID_COLUMNS, label.alias("row_classification")]
    return observed.select(*cols).unionByName(empty.select(*cols))


def classifier_parts(current, skus, outlets, stock, special_weeks, medical_categories=None, *,
                     every_pair: bool = False) -> dict:
    """The classifier's shared pieces (pair attributes, observed and generated
    cells and the label), to pass to several consumers so they are built once.

    ``every_pair`` adds the cells of pairs that never sold, for the full grid;
    ``pairs`` holds only those with sales.
    """
    cats = medical_categories or MEDICAL_CATEGORIES
    index = reuse(_week_index(current))
    row = _week_row(index)
    special = _global_bits(special_weeks.join(F.broadcast(index), "week_start_date"),
                           "special_bits", row)
    row = reuse(row.crossJoin(special))
    special = row.select("special_bits")
    sku_side = reuse(_sku_side(current, skus, stock))
    outlet_side = reuse(_outlet_side(current, outlets, index, row))
    sold = _sold_pairs(current, index, -(-index.count() // 64) or 1)
    pairs = reuse(sold.join(sku_side, "sku_id").join(outlet_side, "outlet_id"))
    unsold = None
    if every_pair:
        unsold = _unsold_pairs(current, sku_side, outlet_side).withColumn("weeks_sold", F.lit(0).cast("long"))
    observed, empty = _grid_parts(current, pairs, index, row, unsold)
    observed = observed.crossJoin(F.broadcast(special))
    freq = _frequency("weeks_sold", "weeks_reported")
    ch = F.col("channel")
    u = F.col("units_sold")
    label = (F.when(F.col("was_observed") & (u > 0), OBSERVED)
             .when(~_has_bit("active_bits"), MISSING)
             .when(F.col("is_low") & (u == 0), STOCKOUT)
             .when(freq > 0.6, TRUE_ZERO)
             .when(freq < 0.2, MISSING)
             .when(_has_bit("special_bits"), TRUE_ZERO)
             .when(ch.isin("kirana", "informal"), MISSING)
             .when(ch.isin("supermarket", "modern_trade"), TRUE_ZERO)
             .when(ch == "medical",
                   F.when(F.col("category").isin(*cats), TRUE_ZERO).otherwise(MISSING))
             .otherwise(UNCERTAIN))
    return {"observed": observed, "empty": empty, "label": label, "pairs": pairs, "row": row,
            "skus": sku_side, "outlets": outlet_side, "cats": cats}


def _unobserved_masks(pairs: DataFrame, row: DataFrame, cats) -> DataFrame:
    """Per pair, as 64-bit words over week positions: the unobserved weeks
    whose label would be kept (true zero or stockout gap) and those that
    would be usable (anything but missing data).  For an unobserved cell
    the label depends only on the pair and on two week sets (outlet active,
    festive or promotion), so this is bit algebra instead of generating
    the cells."""
    freq = _frequency("weeks_sold", "weeks_reported")
    ch = F.col("channel")
    known = ch.isin("kirana", "informal", "supermarket", "modern_trade", "medical")
    chan_zero = (ch.isin("supermarket", "modern_trade")
                 | ((ch == "medical") & F.coalesce(F.col("category").isin(*cats), F.lit(False))))
    all_on = F.lit(-1).cast("long")
    off = F.lit(0).cast("long")
    # Label of an active, unobserved week: fixed by the pair, or by the week
    # being special when the pair falls through to rule 6.
    kept_const = F.when(F.col("is_low") | (freq > 0.6), all_on).when(freq < 0.2, off) \
        .otherwise(F.when(F.coalesce(chan_zero, F.lit(False)), all_on).otherwise(off))
    usable_const = F.when(F.col("is_low") | (freq > 0.6), all_on).when(freq < 0.2, off) \
        .otherwise(F.when(F.coalesce(chan_zero, F.lit(False)) | ~F.coalesce(known, F.lit(False)),
                          all_on).otherwise(off))
    uses_special = ~(F.col("is_low") | (freq > 0.6)) & ~(freq < 0.2)
    j = pairs.crossJoin(F.broadcast(row.select("special_bits", "nwords")))
    j = j.withColumn("_kc", kept_const).withColumn("_uc", usable_const) \
        .withColumn("_sp", uses_special)
    words = F.sequence(F.lit(0), F.col("nwords") - 1)

    def word(arr, i):
        return F.coalesce(F.element_at(arr, i + 1), F.lit(0).cast("long"))

    def mask(const):
        return F.transform(words, lambda i: word("active_bits", i)
                           .bitwiseAND(F.bitwise_not(word("observed_bits", i)))
                           .bitwiseAND(F.col(const).bitwiseOR(
                               F.when(F.col("_sp"), word("special_bits", i)).otherwise(F.lit(0)))))
    return j.select("sku_id", "outlet_id", "channel", mask("_kc").alias("kept_words"),
                    mask("_uc").alias("usable_words"))


def _active_outlets(parts: dict) -> DataFrame:
    """Per week, how many outlets were active: at most one row per week."""
    return (parts["outlets"].crossJoin(F.broadcast(parts["row"].select("weeks")))
            .select("active_bits", F.posexplode("weeks").alias("idx", "week_start_date"))
            .where(_has_bit("active_bits"))
            .groupBy("week_start_date").agg(F.count(F.lit(1)).alias("_active")))


def fast_rollup(parts: dict) -> DataFrame:
    """``rollup_by_sku_week`` of the classified grid without generating it.

    Observed cells (the sales rows) are labelled one by one.  Unobserved
    cells contribute only whether some outlet's cell of the week is kept or
    usable.  For SKUs low on stock that holds when more outlets were active
    than reported the SKU among them; for the others it is an OR of week
    bitmasks over the pairs with sales, as a pair that never sold is missing
    data.  The work grows with sales rows and SKUs x weeks, not with the grid.
    """
    lab = parts["label"]
    kept = ~lab.isin(MISSING, UNCERTAIN)
    usable = lab != MISSING
    obs = parts["observed"].groupBy("sku_id", "week_start_date").agg(
        F.bool_or(kept).alias("_ok"),
        F.sum(F.when(kept, F.col("units_sold")).otherwise(0)).cast("long").alias("kept_units"),
        F.sum(F.when(kept, F.col("returns")).otherwise(0)).cast("long").alias("kept_returns"),
        F.max(F.when(kept, F.col("promotional_flag"))).cast("int").alias("_promo"),
        F.bool_or(usable).alias("_ou"),
        F.sum(F.when(usable, F.col("units_sold")).otherwise(0)).cast("long").alias("usable_units"),
        F.count_if(_has_bit("active_bits")).alias("_reporting"))
    masks = _unobserved_masks(parts["pairs"].where(~F.col("is_low")), parts["row"], parts["cats"])
    per_sku = (masks.select("sku_id", F.posexplode(F.arrays_zip("kept_words", "usable_words"))
                            .alias("w", "b"))
               .groupBy("sku_id", "w")
               .agg(F.bit_or("b.kept_words").alias("k"), F.bit_or("b.usable_words").alias("u"))
               .where(F.col("u") != 0))
    bit = F.explode(F.sequence(F.lit(0), F.lit(63))).alias("p")
    row = parts["row"].select("weeks")
    unobs = (per_sku.select("sku_id", "w", "k", "u", bit)
             .withColumn("idx", F.col("w") * 64 + F.col("p"))
             .where(F.expr("(shiftright(u, p) & 1) = 1"))
             .crossJoin(F.broadcast(row))
             .select("sku_id", F.element_at("weeks", F.col("idx") + 1).alias("week_start_date"),
                     F.expr("(shiftright(k, p) & 1) = 1").alias("_uk"), F.lit(True).alias("_uu")))
    low = parts["skus"].where("is_low").select("sku_id").crossJoin(F.broadcast(_active_outlets(parts)))
    j = (obs.join(unobs, ["sku_id", "week_start_date"], "full_outer")
         .join(low, ["sku_id", "week_start_date"], "full_outer"))
    gap = F.coalesce(F.col("_active") > F.coalesce("_reporting", F.lit(0)), F.lit(False))
    has_kept = F.coalesce(F.col("_ok"), F.lit(False)) | F.coalesce(F.col("_uk"), F.lit(False)) | gap
    has_usable = F.coalesce(F.col("_ou"), F.lit(False)) | F.coalesce(F.col("_uu"), F.lit(False)) | gap
    return j.select(
        "sku_id", "week_start_date", has_kept.alias("has_kept"),
        F.coalesce("kept_units", F.lit(0).cast("long")).alias("kept_units"),
        F.coalesce("kept_returns", F.lit(0).cast("long")).alias("kept_returns"),
        F.coalesce("_promo", F.lit(0)).cast("int").alias("kept_promo"),
        has_usable.alias("has_usable"),
        F.coalesce("usable_units", F.lit(0).cast("long")).alias("usable_units"))


def _outlet_counts(sign: int = 1) -> list:
    """Number of outlets and of kirana outlets among the rows of a group."""
    return [(sign * F.count(F.lit(1))).alias("outlets"),
            (sign * F.count_if(F.col("channel") == "kirana")).alias("kirana_outlets")]


def fast_kept_outlets(parts: dict) -> DataFrame:
    """``kept_outlets`` of the classified grid without generating it.

    A SKU low on stock also keeps every active outlet that never sold it:
    all active outlets less those among its pairs with sales.
    """
    lab = parts["label"]
    pair = ["sku_id", "outlet_id", "channel"]
    obs = parts["observed"].where(~lab.isin(MISSING, UNCERTAIN)).select(*pair)
    masks = _unobserved_masks(parts["pairs"], parts["row"], parts["cats"])
    unobs = masks.where(F.exists("kept_words", lambda x: x != 0)).select(*pair)
    kept = obs.unionByName(unobs).distinct().groupBy("sku_id").agg(*_outlet_counts())
    is_active = F.col("active_bits").isNotNull()
    active = parts["outlets"].where(is_active).agg(*_outlet_counts())
    low = parts["skus"].where("is_low").select("sku_id").crossJoin(F.broadcast(active))
    seen = parts["pairs"].where(F.col("is_low") & is_active).groupBy("sku_id").agg(*_outlet_counts(-1))
    return (kept.unionByName(low).unionByName(seen).groupBy("sku_id")
            .agg(F.sum("outlets").alias("outlets"), F.sum("kirana_outlets").alias("kirana_outlets"))
            .where("outlets > 0"))


def rollup_by_sku_week(classified: DataFrame) -> DataFrame:
    """Per (SKU, week) of the grid: sums over rows usable for forecasting
    (not missing data nor uncertain) and over rows not labelled missing
    data.  Steps downstream of the grid read this rollup, which has one row
    per SKU and week instead of one per outlet as well.  Missing data, most of
    the grid, adds nothing to any sum: SKU-weeks of nothing else have no row."""
    lab = F.col("row_classification")
    kept = ~lab.isin(MISSING, UNCERTAIN)
    usable = lab != MISSING
    return classified.where(usable).groupBy("sku_id", "week_start_date").agg(
        F.bool_or(kept).alias("has_kept"),
        F.sum(F.when(kept, F.col("units_sold")).otherwise(0)).cast("long").alias("kept_units"),
        F.sum(F.when(kept, F.col("returns")).otherwise(0)).cast("long").alias("kept_returns"),
        F.coalesce(F.max(F.when(kept, F.col("promotional_flag"))), F.lit(0)).cast("int")
        .alias("kept_promo"),
        F.bool_or(usable).alias("has_usable"),
        F.sum(F.when(usable, F.col("units_sold")).otherwise(0)).cast("long").alias("usable_units"))


ROLLUP_COLUMNS = ["sku_id", "week_start_date", "has_kept", "kept_units", "kept_returns",
                  "kept_promo", "has_usable", "usable_units"]


def kept_outlets(classified: DataFrame, outlets: DataFrame) -> DataFrame:
    """Per SKU, how many outlets and how many kirana outlets have a row usable
    for forecasting."""
    channels = outlets.groupBy("outlet_id").agg(F.min("channel").alias("channel"))
    return (classified.where(~F.col("row_classification").isin(MISSING, UNCERTAIN))
            .select("sku_id", "outlet_id").distinct()
            .join(channels, "outlet_id", "left")
            .groupBy("sku_id").agg(*_outlet_counts()))


def label_counts(parts: dict) -> DataFrame:
    """Per week of the grid: rows per label, observed rows, and the numbers
    of SKUs and outlets.

    Only the cells of pairs with sales are labelled.  A pair that never sold
    is a stockout gap when its SKU is low on stock and its outlet was active,
    else missing data; both are counted from week totals.
    """
    columns = ["week_start_date", "was_observed", (F.col("is_low") & _has_bit("active_bits")).alias("low"),
               parts["label"].alias("label")]
    cells = parts["observed"].select(*columns).unionByName(parts["empty"].select(*columns))
    counts = cells.groupBy("week_start_date").agg(
        F.count(F.lit(1)).alias("_cells"), F.count_if("was_observed").alias("observed_rows"),
        F.count_if("low").alias("_low_cells"),
        *[F.count_if(F.col("label") == name).alias(name) for name in LABELS])
    skus = parts["skus"].agg(F.count(F.lit(1)).alias("sku_count"), F.count_if("is_low").alias("_low_skus"))
    outlets = parts["outlets"].agg(F.count(F.lit(1)).alias("outlet_count"))
    gaps = F.col("_low_skus") * F.coalesce("_active", F.lit(0)) - F.col("_low_cells")
    return (counts.join(F.broadcast(_active_outlets(parts)), "week_start_date", "left")
            .crossJoin(F.broadcast(skus)).crossJoin(F.broadcast(outlets))
            .withColumn("_gaps", gaps)
            .withColumn(STOCKOUT, F.col(STOCKOUT) + F.col("_gaps"))
            .withColumn(MISSING, F.col(MISSING) + F.col("sku_count") * F.col("outlet_count")
                        - F.col("_cells") - F.col("_gaps"))
            .select("week_start_date", "observed_rows", *LABELS, "sku_count", "outlet_count"))


def classification_report(counts: DataFrame, low_stock: DataFrame) -> DataFrame:
    """One-row summary of the classified grid, from its ``label_counts``."""
    cells = F.col("sku_count") * F.col("outlet_count")
    agg = counts.agg(
        F.coalesce(F.sum(cells), F.lit(0)).alias("total_rows"),
        F.coalesce(F.sum("observed_rows"), F.lit(0)).alias("observed_rows"),
        F.coalesce(F.sum(cells - F.col("observed_rows")), F.lit(0)).alias("reconstructed_rows"),
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in LABELS],
        F.coalesce(F.max("sku_count"), F.lit(0)).alias("sku_count"),
        F.coalesce(F.max("outlet_count"), F.lit(0)).alias("outlet_count"),
        F.count("week_start_date").alias("week_count"),
        F.min("week_start_date").alias("first_week"),
        F.max("week_start_date").alias("last_week"))
    low = low_stock.agg(F.count(F.lit(1)).alias("low_stock_skus"))
    return agg.crossJoin(low).select(
        "total_rows", "observed_rows", "reconstructed_rows", *LABELS,
        "sku_count", "outlet_count", "week_count", "first_week", "last_week", "low_stock_skus")


def data_quality_summary(counts: DataFrame) -> DataFrame:
    """Share of usable grid rows and the mix of rejection causes, from the
    grid's ``label_counts``."""
    def total_of(*labels):
        return F.coalesce(F.sum(sum((F.col(x) for x in labels[1:]), F.col(labels[0]))), F.lit(0))

    counts = counts.agg(
        total_of(OBSERVED, TRUE_ZERO).alias("accepted"),
        total_of(STOCKOUT, UNCERTAIN).alias("rejected"), total_of(MISSING).alias("missing"),
        total_of(STOCKOUT).alias("_gap"), total_of(UNCERTAIN).alias("_unc"))
    total = F.col("accepted") + F.col("rejected")
    return counts.select(
        "accepted", "rejected", "missing",
        F.when(total > 0, F.col("accepted") * 100.0 / total).otherwise(0.0).alias("acceptance_pct"),
        F.when(F.col("rejected") > 0, F.col("_gap") * 100.0 / F.col("rejected")).alias("stockout_gap_pct"),
        F.when(F.col("rejected") > 0, F.col("_unc") * 100.0 / F.col("rejected")).alias("uncertain_pct"))


def weekly_quality_drift(counts: DataFrame, weeks: int = 8, drop_pct: float = 15.0) -> DataFrame:
    """Accepted and rejected rows over the last ``weeks`` weeks, with a drift
    flag when the latest week falls ``drop_pct`` below the previous rolling
    mean.  Works on the grid's ``label_counts`` (one row per week)."""
    per_week = counts.select("week_start_date",
                             (F.col(OBSERVED) + F.col(TRUE_ZERO)).alias("accepted"),
                             (F.col(STOCKOUT) + F.col(UNCERTAIN)).alias("rejected"))
    # Per-week rows are bounded by the calendar span, so a global window is small.
    desc = Window.orderBy(F.col("week_start_date").desc())
    last = per_week.withColumn("_rn", F.row_number().over(desc)).where(F.col("_rn") <= weeks)
    asc = Window.orderBy("week_start_date")
    last = last.withColumn(
        "rolling_avg",
        F.floor(F.avg("accepted").over(asc.rowsBetween(-3, 0))).cast("long"))
    latest = last.where(F.col("_rn") == 1).select(F.col("accepted").alias("_a"))
    prev = last.where(F.col("_rn") == 2).select(F.col("rolling_avg").alias("_r"))
    r = F.when(F.col("_r") == 0, F.lit(1)).otherwise(F.col("_r"))
    drift = (latest.crossJoin(prev)
             .select(F.bround((r - F.col("_a")) * 100.0 / r, 1).alias("drift_pct")))
    out = last.join(F.broadcast(drift), how="left_outer", on=F.lit(True))
    return out.select(
        "week_start_date", F.col("accepted").cast("long").alias("accepted"),
        F.col("rejected").cast("long").alias("rejected"), "rolling_avg",
        F.coalesce("drift_pct", F.lit(0.0)).alias("drift_pct"),
        F.coalesce(F.col("drift_pct") > drop_pct, F.lit(False)).alias("drift"))
