WITH latest AS (SELECT DISTINCT * FROM forecast_runs WHERE run_date = (SELECT max(run_date) FROM forecast_runs)),
per_sku AS (SELECT sku_id, max(mape_score) AS mape, max(model_used) AS model_used FROM latest GROUP BY sku_id)
SELECT sku_id, model_used, mape,
       CASE WHEN mape > 30 THEN 'low_confidence' WHEN mape > 15 THEN 'medium' ELSE 'high' END AS confidence
FROM per_sku
