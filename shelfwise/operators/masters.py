"""Master data: SKUs, outlets and stock, loaded and maintained.

Masters are dimension tables.  Each maintenance operator returns the new
version of the table (an immutable snapshot) instead of mutating in place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import is_blank
from shelfwise.functions.ranking import top_k

# Defaults for absent master fields: shelf life (days), minimum order
# quantity, supplier lead time (days) and outlet channel.
DEFAULT_SHELF_LIFE = 365
DEFAULT_MOQ = 6
DEFAULT_LEAD_TIME = 7
DEFAULT_CHANNEL = "kirana"

SKU_LOAD_COLUMNS = ["sku_id", "store_id", "product_name", "brand", "category",
                    "unit_price", "cost_price", "shelf_life_days", "moq_from_supplier",
                    "supplier_lead_time_days", "is_active"]


def load_sku_master(skus: DataFrame) -> DataFrame:
    """SKU master for planning: null shelf life, MOQ and lead time take the
    defaults; zeros and other values stay."""
    return skus.select(
        "sku_id", "store_id", "product_name", "brand", "category", "unit_price", "cost_price",
        F.coalesce("shelf_life_days", F.lit(DEFAULT_SHELF_LIFE)).cast("int").alias("shelf_life_days"),
        F.coalesce("moq_from_supplier", F.lit(DEFAULT_MOQ)).cast("int").alias("moq_from_supplier"),
        F.coalesce("supplier_lead_time_days", F.lit(DEFAULT_LEAD_TIME)).cast("int")
        .alias("supplier_lead_time_days"),
        "is_active")


def load_inventory(stock: DataFrame, skus: DataFrame) -> DataFrame:
    """Stock rows of known SKUs; absent in-transit and committed are 0."""
    return (stock.join(skus.select("sku_id"), "sku_id", "left_semi")
            .select("sku_id", "store_id", "warehouse_stock",
                    F.coalesce("in_transit_qty", F.lit(0)).cast("int").alias("in_transit_qty"),
                    F.coalesce("committed_qty", F.lit(0)).cast("int").alias("committed_qty"),
                    "last_receipt_date"))


def export_outlets(outlets: DataFrame) -> DataFrame:
    """Outlets in the weekly steps' schema: outlet type taken from the channel."""
    channel = F.coalesce("channel", F.lit(DEFAULT_CHANNEL))
    return outlets.select(
        "outlet_id", F.coalesce("outlet_name", F.lit("")).alias("outlet_name"),
        channel.alias("outlet_type"), "city", "area", channel.alias("channel"), "store_id")


def reconcile_channel(outlets: DataFrame) -> DataFrame:
    """Set channel := outlet_type, reporting which rows changed (null-safe)."""
    return outlets.select(
        "outlet_id", "outlet_type", F.col("channel").alias("old_channel"),
        F.col("outlet_type").alias("channel"),
        (~F.col("channel").eqNullSafe(F.col("outlet_type"))).alias("changed"))


# Placeholder tax fields for SKUs whose supplier data is missing: the buyer's
# state, the HSN code per category (9999 otherwise) and the GST rate (%).
PLACEHOLDER_STATE = "Maharashtra"
PLACEHOLDER_STATE_CODE = "27"
HSN_BY_CATEGORY = {"personal_care": "3401", "household": "3402", "packaged_food": "1905"}
HSN_DEFAULT = "9999"
DEFAULT_GST_RATE = 18


def backfill_tax_fields(skus: DataFrame) -> DataFrame:
    """Fill only empty supplier and tax fields so purchase orders can be raised."""
    cat = F.lower("category")
    hsn = F.lit(HSN_DEFAULT)
    for name, code in reversed(list(HSN_BY_CATEGORY.items())):
        hsn = F.when(cat == name, F.lit(code)).otherwise(hsn)
    gstin = F.concat(F.lit(PLACEHOLDER_STATE_CODE),
                     F.upper(F.substring(F.sha1(F.encode("brand", "UTF-8")), 1, 13)))
    rate = F.col("gst_rate")
    rate_empty = rate.isNull() | (rate == 0)
    fills = {
        "supplier_name": (is_blank("supplier_name"), F.col("brand")),
        "supplier_state": (is_blank("supplier_state"), F.lit(PLACEHOLDER_STATE)),
        "supplier_gstin": (is_blank("supplier_gstin"), gstin),
        "hsn_code": (is_blank("hsn_code"), hsn),
    }
    out = skus.select(
        "sku_id",
        *[F.when(empty, value).otherwise(F.col(c)).alias(c) for c, (empty, value) in fills.items()],
        F.when(rate_empty, F.lit(DEFAULT_GST_RATE).cast("decimal(5,2)")).otherwise(rate)
        .cast("decimal(5,2)").alias("gst_rate"),
        reduce(lambda a, b: a | b, [empty for empty, _ in fills.values()] + [rate_empty])
        .alias("changed"))
    ready = (~is_blank("supplier_name") & ~is_blank("supplier_gstin") & ~is_blank("hsn_code")
             & F.coalesce(F.col("gst_rate") > 0, F.lit(False)))
    return out.select("sku_id", "supplier_name", "supplier_state", "supplier_gstin", "hsn_code",
                      "gst_rate", "changed", ready.alias("po_ready"))


def scope_to_stores(skus: DataFrame, outlets: DataFrame, store_ids: list[str] | None) -> DataFrame:
    """SKUs and outlets a user may see: ``None`` means all stores, an empty
    list none."""
    rows = (skus.select(F.lit("sku").alias("entity"), F.col("sku_id").alias("id"), "store_id",
                        F.col("product_name").alias("name"))
            .unionByName(outlets.select(F.lit("outlet").alias("entity"),
                                        F.col("outlet_id").alias("id"), "store_id",
                                        F.col("outlet_name").alias("name"))))
    if store_ids is None:
        return rows
    if not store_ids:
        return rows.where(F.lit(False))
    return rows.where(F.col("store_id").isin(list(store_ids)))


def search_skus(skus: DataFrame, text: str, category: str | None, page: int,
                page_size: int = 25) -> DataFrame:
    """Case-insensitive substring search with a category filter, one page.

    Matches are numbered by ``sku_id``.  Every task keeps only the rows up to
    the end of the page, and only those are merged and numbered.
    """
    needle = text.lower()
    match = (F.lower("product_name").contains(needle) | F.lower("sku_id").contains(needle))
    if category is not None:
        match = match & (F.col("category") == category)
    hits = skus.where(match).select("sku_id", "product_name", "category")
    numbered = top_k(hits, [F.col("sku_id")], page * page_size, "position")
    return (numbered.where(F.col("position") > (page - 1) * page_size)
            .select("position", "sku_id", "product_name", "category"))


# Columns that an uploaded SKU file must have; the code may be called sku_code.
UPLOAD_COLUMNS = ["product_name", "brand", "category"]


def upsert_skus(master: DataFrame, upload: DataFrame) -> DataFrame:
    """Merge uploaded SKU files into the master, keeping the last whole row per
    SKU code.

    The upload's rows come after the master's, in the order of their files
    (``uploaded_at``, ``upload_id``) and of ``row_no``.  A file whose header lacks a
    required column is left out, and so are rows without a code.  Columns that files
    do not have are null in the merged row; uploaded SKUs are active.
    """
    names = F.split("header", ",")
    whole = (F.arrays_overlap(names, F.array(F.lit("sku_id"), F.lit("sku_code")))
             & (F.size(F.array_except(F.array(*[F.lit(c) for c in UPLOAD_COLUMNS]), names)) == 0))
    order = ["uploaded_at", "upload_id", "row_no"]
    new = (upload.where(whole).withColumn("sku_id", F.trim("sku_id")).where(~is_blank("sku_id"))
           .withColumn("is_active", F.lit(True)).select(*[c for c in master.columns if c in
                                                          {*upload.columns, "is_active"}], *order))
    rows = master.unionByName(new, allowMissingColumns=True)
    rest = F.struct(*[c for c in master.columns if c != "sku_id"])
    # Master rows have no upload time, and null sorts first.
    return (rows.groupBy("sku_id").agg(F.max_by(rest, F.struct(*order)).alias("row"))
            .select("sku_id", "row.*").select(*master.columns))


# Text fields that an edit clears by setting them to "".
CLEARABLE = ["hsn_code", "supplier_name", "supplier_gstin", "supplier_state"]
INSERT_DEFAULTS = {"shelf_life_days": DEFAULT_SHELF_LIFE, "moq_from_supplier": DEFAULT_MOQ,
                   "supplier_lead_time_days": DEFAULT_LEAD_TIME}


def edit_skus(master: DataFrame, edits: DataFrame, store_ids: list[str] | None = None) -> DataFrame:
    """The master after single inserts, patches and deletions, in the order of
    ``edit_no``.

    An edit applies to the SKU with its trimmed code in its own store; edits of
    stores outside ``store_ids`` (``None``: all) and without a code are refused.  An
    insert of a SKU that exists at that time does nothing; a null or 0 shelf life,
    minimum order or lead time takes the default.  A patch sets the columns named in
    ``fields`` if the SKU exists, each to its last value; an empty tax or supplier
    text becomes null.  Edits are aggregated per SKU, however many one has.
    """
    key = ["sku_id", "store_id"]
    edits = edits.withColumn("sku_id", F.trim("sku_id")).where(~is_blank("sku_id"))
    if store_ids is not None:
        edits = edits.where(F.col("store_id").isin(*store_ids) if store_ids else F.lit(False))
    number, action = F.col("edit_no"), F.col("action")
    values = [c for c in master.columns if c in edits.columns and c not in key]
    cleaned = edits.select(*key, "edit_no", "action", "fields", *[
        (F.nullif(F.col(c), F.lit("")) if c in CLEARABLE else F.col(c)).alias(c) for c in values])

    deleted = cleaned.groupBy(key).agg(F.max(F.when(action == "delete", number)).alias("_deleted"))
    known = master.withColumn("_edit", F.lit(0).cast("long"))
    fresh = cleaned.where(action == "insert").select(*key, number.alias("_edit"), *[
        F.coalesce(F.nullif(F.col(c), F.lit(0)), F.lit(INSERT_DEFAULTS[c])).alias(c)
        if c in INSERT_DEFAULTS else F.col(c) for c in values])
    # A SKU lives on from its first row after its last deletion.
    rest = [c for c in known.columns if c not in key]
    alive = (known.unionByName(fresh.withColumn("is_active", F.lit(True)), allowMissingColumns=True)
             .join(deleted, key, "left").where(F.col("_deleted").isNull() | (F.col("_edit") > F.col("_deleted")))
             .groupBy(key).agg(F.min_by(F.struct(*rest), "_edit").alias("row")).select(*key, "row.*"))

    patches = alive.select(*key, F.col("_edit").alias("_since")).join(
        cleaned.where(action == "patch"), key).where(number > F.col("_since"))
    # A struct keeps a value that was set to null apart from one never set.
    changes = patches.groupBy(key).agg(*[
        F.max_by(F.when(F.array_contains("fields", c), F.struct(F.col(c).alias("value"))),
                 F.when(F.array_contains("fields", c), number)).alias(f"_{c}") for c in values])
    return alive.join(changes, key, "left").select(*[
        F.when(F.col(f"_{c}").isNotNull(), F.col(f"_{c}.value")).otherwise(F.col(c)).alias(c)
        if c in values else F.col(c) for c in master.columns])


def with_tax_fields(skus: DataFrame, filled: DataFrame) -> DataFrame:
    """The master with the supplier and tax fields that ``backfill_tax_fields`` filled."""
    fields = ["supplier_name", "supplier_state", "supplier_gstin", "hsn_code", "gst_rate"]
    return skus.drop(*fields).join(filled.select("sku_id", *fields), "sku_id").select(*skus.columns)
