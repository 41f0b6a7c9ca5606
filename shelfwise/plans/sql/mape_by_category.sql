WITH latest AS (SELECT DISTINCT * FROM forecast_runs WHERE run_date = (SELECT max(run_date) FROM forecast_runs)),
per_sku AS (SELECT sku_id, max(mape_score) AS mape, max(model_used) AS model_used FROM latest GROUP BY sku_id)
SELECT coalesce(m.category, 'unknown') AS category, avg(p.mape) AS mean_mape, CAST(count(*) AS BIGINT) AS sku_count
FROM per_sku p LEFT JOIN sku_master m USING (sku_id) GROUP BY 1
