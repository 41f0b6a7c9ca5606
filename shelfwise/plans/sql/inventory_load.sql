SELECT sku_id, store_id, warehouse_stock, CAST(coalesce(in_transit_qty, 0) AS INTEGER) AS in_transit_qty,
       CAST(coalesce(committed_qty, 0) AS INTEGER) AS committed_qty, last_receipt_date
FROM stock_snapshot WHERE sku_id IN (SELECT sku_id FROM sku_master)
