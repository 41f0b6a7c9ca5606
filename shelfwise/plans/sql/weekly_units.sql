WITH cur AS (
  SELECT week_start_date, sku_id, outlet_id, units_sold, returns, promotional_flag, upload_id,
         CAST(loaded_at AS TIMESTAMP) AS loaded_at
  FROM (SELECT *, row_number() OVER (
          PARTITION BY week_start_date, sku_id, outlet_id
          ORDER BY loaded_at DESC, upload_id DESC, units_sold DESC NULLS LAST,
                   returns DESC NULLS LAST, promotional_flag DESC NULLS LAST) AS rn
        FROM sales_history)
  WHERE rn = 1),
w AS (SELECT DISTINCT week_start_date FROM cur)
SELECT 'sku' AS dimension, s.sku_id AS id, w.week_start_date,
       CAST(coalesce(sum(coalesce(c.units_sold, 0)), 0) AS BIGINT) AS units
FROM (SELECT DISTINCT sku_id FROM cur) s CROSS JOIN w
LEFT JOIN cur c ON c.sku_id = s.sku_id AND c.week_start_date = w.week_start_date GROUP BY 1, 2, 3
UNION ALL
SELECT 'outlet', o.outlet_id, w.week_start_date, CAST(coalesce(sum(coalesce(c.units_sold, 0)), 0) AS BIGINT)
FROM (SELECT DISTINCT outlet_id FROM cur) o CROSS JOIN w
LEFT JOIN cur c ON c.outlet_id = o.outlet_id AND c.week_start_date = w.week_start_date GROUP BY 1, 2, 3
