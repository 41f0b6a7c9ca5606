WITH pl AS (SELECT DISTINCT * FROM po_lines),
mr AS (SELECT *, row_number() OVER (PARTITION BY store_id, po_number, sku_id ORDER BY updated_at DESC,
                  CASE po_status WHEN 'received' THEN 2 WHEN 'approved' THEN 1 WHEN 'draft' THEN 0 END DESC) AS rn
       FROM pl),
merged AS (SELECT store_id, po_number, sku_id, created_date, qty_ordered, unit_price, total_value,
                  supplier_name, cgst_rate, sgst_rate, igst_rate, po_status,
                  CAST(updated_at AS TIMESTAMP) AS updated_at FROM mr WHERE rn = 1),
lines AS (SELECT *, round_even(total_value * cgst_rate / 100, 2) + round_even(total_value * sgst_rate / 100, 2)
                    + round_even(total_value * igst_rate / 100, 2) AS tx,
                 CASE po_status WHEN 'draft' THEN 0 WHEN 'approved' THEN 1 WHEN 'received' THEN 2 END AS rk
          FROM merged),
roll AS (SELECT store_id, po_number, min(created_date) AS created_date,
                arg_min(supplier_name, sku_id) AS supplier_name,
                ['draft', 'approved', 'received'][min(rk) + 1] AS po_status,
                CAST(count(*) AS BIGINT) AS item_count,
                CAST(sum(total_value) AS DECIMAL(16,2)) AS subtotal, CAST(sum(tx) AS DECIMAL(16,2)) AS tax,
                CAST(sum(total_value) + sum(tx) AS DECIMAL(16,2)) AS total,
                bool_or(igst_rate > 0) AS interstate
         FROM lines GROUP BY store_id, po_number)
SELECT * FROM roll
