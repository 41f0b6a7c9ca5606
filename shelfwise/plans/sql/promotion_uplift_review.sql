-- Units in a promotion's weeks against the last eight weeks before it without any promotion of the SKU.
WITH cur AS (
  SELECT week_start_date, sku_id, outlet_id, units_sold, returns, promotional_flag, upload_id,
         CAST(loaded_at AS TIMESTAMP) AS loaded_at
  FROM (SELECT *, row_number() OVER (
          PARTITION BY week_start_date, sku_id, outlet_id
          ORDER BY loaded_at DESC, upload_id DESC, units_sold DESC NULLS LAST,
                   returns DESC NULLS LAST, promotional_flag DESC NULLS LAST) AS rn
        FROM sales_history)
  WHERE rn = 1),
u AS (
  SELECT s.sku_id, w.week_start_date AS wk, coalesce(sum(c.units_sold), 0) AS units
  FROM (SELECT DISTINCT sku_id FROM cur) s CROSS JOIN (SELECT DISTINCT week_start_date FROM cur) w
  LEFT JOIN cur c ON c.sku_id = s.sku_id AND c.week_start_date = w.week_start_date GROUP BY 1, 2),
p AS (
  SELECT DISTINCT promo_id, start_date, end_date, uplift_pct, trim(unnest(string_split(sku_ids, ','))) AS sku_id
  FROM promotions),
promo AS (
  SELECT promo_id, p.sku_id, start_date, uplift_pct, count(*) AS n, avg(units) AS promo_avg
  FROM p JOIN u ON u.sku_id = p.sku_id AND wk BETWEEN start_date AND end_date GROUP BY ALL),
free AS (
  SELECT * FROM u WHERE NOT EXISTS (
    SELECT 1 FROM p WHERE p.sku_id = u.sku_id AND u.wk BETWEEN p.start_date AND p.end_date)),
base AS (
  SELECT promo_id, sku_id, avg(units) AS baseline_avg
  FROM (SELECT promo.promo_id, promo.sku_id, units,
               row_number() OVER (PARTITION BY promo.promo_id, promo.sku_id ORDER BY wk DESC) AS rn
        FROM promo JOIN free ON free.sku_id = promo.sku_id AND wk < start_date)
  WHERE rn <= 8 GROUP BY 1, 2)
SELECT promo_id, sku_id, CAST(n AS INTEGER) AS promo_weeks, promo_avg, baseline_avg,
       CASE WHEN baseline_avg > 0 THEN (promo_avg / baseline_avg - 1) * 100 END AS actual_uplift_pct,
       uplift_pct AS planned_uplift_pct, (promo_avg - baseline_avg) * n AS extra_units
FROM promo LEFT JOIN base USING (promo_id, sku_id)
