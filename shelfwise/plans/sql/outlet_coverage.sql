WITH cur AS (
  SELECT week_start_date, sku_id, outlet_id, units_sold, returns, promotional_flag, upload_id,
         CAST(loaded_at AS TIMESTAMP) AS loaded_at
  FROM (SELECT *, row_number() OVER (
          PARTITION BY week_start_date, sku_id, outlet_id
          ORDER BY loaded_at DESC, upload_id DESC, units_sold DESC NULLS LAST,
                   returns DESC NULLS LAST, promotional_flag DESC NULLS LAST) AS rn
        FROM sales_history)
  WHERE rn = 1),
N AS (SELECT count(DISTINCT week_start_date) AS n, max(week_start_date) AS m FROM cur),
p AS (SELECT outlet_id, count(DISTINCT week_start_date) AS wp,
             bool_or(week_start_date = (SELECT m FROM N)) AS lastw FROM cur GROUP BY 1),
j AS (SELECT o.outlet_id, coalesce(p.wp, 0) AS wp, coalesce(p.lastw, false) AS lastw,
             coalesce(coalesce(p.wp, 0) / (SELECT n FROM N), 0.0) AS share
      FROM outlet_master o LEFT JOIN p ON p.outlet_id = o.outlet_id)
SELECT outlet_id, CAST(wp AS INTEGER) AS weeks_present, CAST(share AS DOUBLE) AS share,
       CASE WHEN share >= 0.9 THEN 'active' WHEN share >= 0.5 THEN 'partial' WHEN share >= 0.1 THEN 'low'
            WHEN share > 0 THEN 'rare' ELSE 'never' END AS bucket, lastw AS reported_last_week
FROM j
