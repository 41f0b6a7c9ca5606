SELECT m.sku_id, CAST(coalesce(sum(coalesce(b.qty_received, 0)), 0) AS BIGINT) AS qty
FROM sku_master m LEFT JOIN (SELECT DISTINCT * FROM batch_receipts WHERE expiry_date > DATE '2024-12-30') b
  ON b.sku_id = m.sku_id
GROUP BY m.sku_id
