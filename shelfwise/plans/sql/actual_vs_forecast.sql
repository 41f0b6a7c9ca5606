WITH cur AS (
  SELECT week_start_date, sku_id, outlet_id, units_sold, returns, promotional_flag, upload_id,
         CAST(loaded_at AS TIMESTAMP) AS loaded_at
  FROM (SELECT *, row_number() OVER (
          PARTITION BY week_start_date, sku_id, outlet_id
          ORDER BY loaded_at DESC, upload_id DESC, units_sold DESC NULLS LAST,
                   returns DESC NULLS LAST, promotional_flag DESC NULLS LAST) AS rn
        FROM sales_history)
  WHERE rn = 1),
weeks AS (SELECT DISTINCT week_start_date FROM cur),
skus AS (SELECT DISTINCT sku_id FROM cur),
act AS (SELECT s.sku_id, w.week_start_date, CAST(coalesce(sum(coalesce(c.units_sold, 0)), 0) AS BIGINT) AS units
        FROM skus s CROSS JOIN weeks w LEFT JOIN cur c ON c.sku_id = s.sku_id AND c.week_start_date = w.week_start_date
        GROUP BY 1, 2),
tot AS (SELECT sku_id, CAST(sum(units) AS BIGINT) AS total_sold FROM act GROUP BY 1),
latest AS (SELECT DISTINCT sku_id, week_start_date, forecasted_units FROM forecast_runs
           WHERE run_date = (SELECT max(run_date) FROM forecast_runs))
SELECT a.sku_id, 'actual' AS series, a.week_start_date, a.units, t.total_sold FROM act a JOIN tot t USING (sku_id)
UNION ALL
SELECT a.sku_id, 'forecast', a.week_start_date, a.units, t.total_sold FROM act a JOIN tot t USING (sku_id)
WHERE a.week_start_date = (SELECT max(week_start_date) FROM weeks)
UNION ALL
SELECT l.sku_id, 'forecast', l.week_start_date, CAST(l.forecasted_units AS BIGINT), t.total_sold
FROM latest l JOIN tot t USING (sku_id)
