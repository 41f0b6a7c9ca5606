WITH cur AS (
  SELECT week_start_date, sku_id, outlet_id, units_sold, returns, promotional_flag, upload_id,
         CAST(loaded_at AS TIMESTAMP) AS loaded_at
  FROM (SELECT *, row_number() OVER (
          PARTITION BY week_start_date, sku_id, outlet_id
          ORDER BY loaded_at DESC, upload_id DESC, units_sold DESC NULLS LAST,
                   returns DESC NULLS LAST, promotional_flag DESC NULLS LAST) AS rn
        FROM sales_history)
  WHERE rn = 1),
M AS (SELECT max(week_start_date) AS m FROM cur),
rec AS (SELECT * FROM cur WHERE week_start_date >= (SELECT m FROM M) - INTERVAL 56 DAY),
rev AS (SELECT c.*, coalesce(coalesce(c.units_sold, 0) * s.unit_price, 0) AS revenue
        FROM cur c LEFT JOIN sku_master s ON s.sku_id = c.sku_id)
SELECT o.outlet_id, CAST(floor(coalesce(sum(coalesce(r.units_sold, 0)), 0) / 8) AS BIGINT) AS weekly_units
FROM outlet_master o LEFT JOIN rec r ON r.outlet_id = o.outlet_id GROUP BY o.outlet_id
