-- Outlet-weeks of the cross product whose units over all SKUs sum to 0.
WITH cur AS (
  SELECT week_start_date, sku_id, outlet_id, units_sold, returns, promotional_flag, upload_id,
         CAST(loaded_at AS TIMESTAMP) AS loaded_at
  FROM (SELECT *, row_number() OVER (
          PARTITION BY week_start_date, sku_id, outlet_id
          ORDER BY loaded_at DESC, upload_id DESC, units_sold DESC NULLS LAST,
                   returns DESC NULLS LAST, promotional_flag DESC NULLS LAST) AS rn
        FROM sales_history)
  WHERE rn = 1),
o AS (SELECT DISTINCT outlet_id FROM cur), w AS (SELECT DISTINCT week_start_date FROM cur),
t AS (SELECT outlet_id, week_start_date, sum(coalesce(units_sold, 0)) AS u FROM cur GROUP BY 1, 2)
SELECT o.outlet_id, w.week_start_date
FROM o CROSS JOIN w LEFT JOIN t ON t.outlet_id = o.outlet_id AND t.week_start_date = w.week_start_date
WHERE coalesce(t.u, 0) = 0
