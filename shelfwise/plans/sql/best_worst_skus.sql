WITH latest AS (SELECT DISTINCT * FROM forecast_runs WHERE run_date = (SELECT max(run_date) FROM forecast_runs)),
per_sku AS (SELECT sku_id, max(mape_score) AS mape, max(model_used) AS model_used FROM latest GROUP BY sku_id),
r AS (SELECT sku_id, mape, row_number() OVER (ORDER BY mape ASC NULLS LAST, sku_id) AS b,
             row_number() OVER (ORDER BY mape DESC NULLS LAST, sku_id) AS w FROM per_sku)
SELECT 'best' AS side, CAST(b AS INTEGER) AS rank, sku_id, mape FROM r WHERE b <= 5
UNION ALL
SELECT 'worst', CAST(w AS INTEGER), sku_id, mape FROM r WHERE w <= 5
