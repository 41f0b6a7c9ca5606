WITH latest AS (SELECT DISTINCT * FROM forecast_runs WHERE run_date = (SELECT max(run_date) FROM forecast_runs)),
per_sku AS (SELECT sku_id, max(mape_score) AS mape, max(model_used) AS model_used FROM latest GROUP BY sku_id)
SELECT CAST(count(*) AS BIGINT) AS sku_count,
       CAST(count(*) FILTER (WHERE model_used IS DISTINCT FROM 'rolling_average') AS BIGINT) AS tree_model_count,
       CAST(count(*) FILTER (WHERE model_used = 'rolling_average') AS BIGINT) AS rolling_average_count,
       CAST(count(*) FILTER (WHERE mape > 30) AS BIGINT) AS low_confidence_count,
       coalesce(round_even(avg(mape) FILTER (WHERE mape < 900), 2), 0.0) AS overall_mape
FROM per_sku
