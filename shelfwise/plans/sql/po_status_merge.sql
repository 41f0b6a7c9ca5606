WITH pl AS (SELECT DISTINCT * FROM po_lines),
mr AS (SELECT *, row_number() OVER (PARTITION BY store_id, po_number, sku_id ORDER BY updated_at DESC,
                  CASE po_status WHEN 'received' THEN 2 WHEN 'approved' THEN 1 WHEN 'draft' THEN 0 END DESC) AS rn
       FROM pl),
merged AS (SELECT store_id, po_number, sku_id, created_date, qty_ordered, unit_price, total_value,
                  supplier_name, cgst_rate, sgst_rate, igst_rate, po_status,
                  CAST(updated_at AS TIMESTAMP) AS updated_at FROM mr WHERE rn = 1)
SELECT * FROM merged
