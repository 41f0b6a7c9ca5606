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
        FROM cur c LEFT JOIN sku_master s ON s.sku_id = c.sku_id),
per AS (SELECT outlet_id,
               CAST(sum(CASE WHEN week_start_date = (SELECT m FROM M) THEN revenue ELSE 0 END) AS DOUBLE) AS lw,
               CAST(sum(CASE WHEN week_start_date >= (SELECT m FROM M) - INTERVAL 56 DAY THEN revenue ELSE 0 END)
                    AS DOUBLE) AS l8
        FROM rev GROUP BY outlet_id),
r AS (SELECT *, row_number() OVER (ORDER BY lw DESC, outlet_id) AS a,
             row_number() OVER (ORDER BY lw ASC, outlet_id) AS b,
             row_number() OVER (ORDER BY l8 DESC, outlet_id) AS c FROM per)
SELECT 'top_last_week' AS board, CAST(a AS INTEGER) AS rank, outlet_id, lw AS revenue FROM r WHERE a <= 10
UNION ALL SELECT 'bottom_last_week', CAST(b AS INTEGER), outlet_id, lw FROM r WHERE b <= 10
UNION ALL SELECT 'top_8w', CAST(c AS INTEGER), outlet_id, l8 FROM r WHERE c <= 10
