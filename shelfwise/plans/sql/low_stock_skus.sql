-- Snapshot rows whose warehouse stock is below the MOQ (20 without a usable MOQ).
SELECT s.sku_id, s.warehouse_stock,
       CAST(CASE WHEN m.moq_from_supplier > 0 THEN m.moq_from_supplier ELSE 20 END AS INTEGER) AS threshold
FROM stock_snapshot s LEFT JOIN sku_master m ON s.sku_id = m.sku_id
WHERE s.warehouse_stock < CASE WHEN m.moq_from_supplier > 0 THEN m.moq_from_supplier ELSE 20 END
