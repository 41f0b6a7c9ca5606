WITH latest AS (SELECT DISTINCT * FROM forecast_runs WHERE run_date = (SELECT max(run_date) FROM forecast_runs)),
per_sku AS (SELECT sku_id, max(mape_score) AS mape, max(model_used) AS model_used FROM latest GROUP BY sku_id),
bands(band, band_order) AS (VALUES ('0-5', 1), ('5-10', 2), ('10-20', 3), ('20-30', 4), ('30+', 5)),
b AS (SELECT CASE WHEN mape <= 5 THEN '0-5' WHEN mape <= 10 THEN '5-10' WHEN mape <= 20 THEN '10-20'
                  WHEN mape <= 30 THEN '20-30' WHEN mape > 30 THEN '30+' END AS band FROM per_sku)
SELECT bands.band, CAST(bands.band_order AS INTEGER) AS band_order,
       CAST(count(b.band) AS BIGINT) AS sku_count
FROM bands LEFT JOIN b ON b.band = bands.band GROUP BY 1, 2
