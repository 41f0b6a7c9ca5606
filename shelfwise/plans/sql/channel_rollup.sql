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
rr AS (SELECT r.*, coalesce(coalesce(r.units_sold, 0) * s.unit_price, 0) AS revenue
       FROM rec r LEFT JOIN sku_master s ON s.sku_id = r.sku_id),
ch AS (SELECT o.channel, CAST(sum(rr.revenue) AS DOUBLE) AS revenue
       FROM rr JOIN outlet_master o ON o.outlet_id = rr.outlet_id WHERE o.channel IS NOT NULL GROUP BY 1),
cnt AS (SELECT channel, count(*) AS n FROM outlet_master GROUP BY 1)
SELECT ch.channel, ch.revenue, CAST(coalesce(cnt.n, 0) AS BIGINT) AS outlet_count,
       CAST(floor(ch.revenue / greatest(coalesce(cnt.n, 0), 1)) AS BIGINT) AS revenue_per_outlet
FROM ch LEFT JOIN cnt ON cnt.channel = ch.channel
