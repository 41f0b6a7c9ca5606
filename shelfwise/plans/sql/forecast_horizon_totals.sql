WITH latest AS (SELECT DISTINCT * FROM forecast_runs WHERE run_date = (SELECT max(run_date) FROM forecast_runs)),
per_sku AS (SELECT sku_id, max(mape_score) AS mape, max(model_used) AS model_used FROM latest GROUP BY sku_id)
SELECT week_start_date, CAST(sum(forecasted_units) AS BIGINT) AS total_units,
       CAST(count(DISTINCT sku_id) AS BIGINT) AS sku_count FROM latest GROUP BY 1
