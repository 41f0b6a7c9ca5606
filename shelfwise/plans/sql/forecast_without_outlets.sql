-- SKUs of the latest published forecast without units in the last 8 weeks of current sales.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (
          PARTITION BY week_start_date, sku_id, outlet_id
          ORDER BY loaded_at DESC, upload_id DESC, units_sold DESC NULLS LAST) AS rn
        FROM sales_history)
  WHERE rn = 1),
recent AS (SELECT DISTINCT week_start_date FROM cur ORDER BY 1 DESC LIMIT 8),
sold AS (SELECT DISTINCT sku_id FROM cur
         WHERE units_sold > 0 AND week_start_date IN (SELECT week_start_date FROM recent)),
latest AS (SELECT DISTINCT * FROM forecast_runs WHERE run_date = (SELECT max(run_date) FROM forecast_runs))
SELECT sku_id, CAST(sum(forecasted_units) AS BIGINT) AS forecasted_units
FROM latest WHERE sku_id NOT IN (SELECT sku_id FROM sold) GROUP BY sku_id
