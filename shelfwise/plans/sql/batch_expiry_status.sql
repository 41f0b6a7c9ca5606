WITH b AS (SELECT DISTINCT r.* FROM batch_receipts r WHERE r.expiry_date IS NOT NULL),
st AS (SELECT b.sku_id, b.batch_no, m.product_name, m.category, b.qty_received AS qty, b.expiry_date,
              b.receipt_date, CAST(datediff('day', DATE '2024-12-30', b.expiry_date) AS INTEGER) AS days_to_expiry
       FROM b JOIN sku_master m ON m.sku_id = b.sku_id),
s AS (SELECT *, CASE WHEN days_to_expiry < 0 THEN 'expired' WHEN days_to_expiry < 14 THEN 'critical'
                     WHEN days_to_expiry < 30 THEN 'warning' ELSE 'ok' END AS status FROM st)
SELECT * FROM s
