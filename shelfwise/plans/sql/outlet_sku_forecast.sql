-- Each SKU's latest published forecast, split by the outlets' recent units.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (
          PARTITION BY week_start_date, sku_id, outlet_id
          ORDER BY loaded_at DESC, upload_id DESC, units_sold DESC NULLS LAST,
                   returns DESC NULLS LAST, promotional_flag DESC NULLS LAST) AS rn
        FROM sales_history)
  WHERE rn = 1),
recent AS (SELECT DISTINCT week_start_date FROM cur ORDER BY 1 DESC LIMIT 8),
sold AS (SELECT sku_id, outlet_id, sum(greatest(coalesce(units_sold, 0), 0)) AS units
         FROM cur WHERE week_start_date IN (SELECT week_start_date FROM recent) GROUP BY ALL HAVING units > 0),
shares AS (SELECT sku_id, outlet_id, CAST(units / sum(units) OVER (PARTITION BY sku_id) AS DOUBLE) AS outlet_share
           FROM sold),
latest AS (SELECT DISTINCT * FROM forecast_runs WHERE run_date = (SELECT max(run_date) FROM forecast_runs))
SELECT sku_id, outlet_id, week_start_date, outlet_share,
       CAST(forecasted_units * outlet_share AS DOUBLE) AS forecasted_units
FROM shares JOIN latest USING (sku_id)
