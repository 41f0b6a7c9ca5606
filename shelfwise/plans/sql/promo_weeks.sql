-- Sales weeks starting inside any promotion.
WITH cur AS (
  SELECT week_start_date, sku_id, outlet_id, units_sold, returns, promotional_flag, upload_id,
         CAST(loaded_at AS TIMESTAMP) AS loaded_at
  FROM (SELECT *, row_number() OVER (
          PARTITION BY week_start_date, sku_id, outlet_id
          ORDER BY loaded_at DESC, upload_id DESC, units_sold DESC NULLS LAST,
                   returns DESC NULLS LAST, promotional_flag DESC NULLS LAST) AS rn
        FROM sales_history)
  WHERE rn = 1)
SELECT DISTINCT w.week_start_date
FROM (SELECT DISTINCT week_start_date FROM cur) w
WHERE EXISTS (SELECT 1 FROM promotions p
              WHERE w.week_start_date BETWEEN p.start_date AND p.end_date)
