WITH cur AS (
  SELECT week_start_date, sku_id, outlet_id, units_sold, returns, promotional_flag, upload_id,
         CAST(loaded_at AS TIMESTAMP) AS loaded_at
  FROM (SELECT *, row_number() OVER (
          PARTITION BY week_start_date, sku_id, outlet_id
          ORDER BY loaded_at DESC, upload_id DESC, units_sold DESC NULLS LAST,
                   returns DESC NULLS LAST, promotional_flag DESC NULLS LAST) AS rn
        FROM sales_history)
  WHERE rn = 1),
L AS (SELECT max(week_start_date) AS l FROM cur),
fc AS (SELECT sku_id, week_start_date, CAST(arg_max(forecasted_units, run_date) AS BIGINT) AS forecasted_units
       FROM forecast_runs GROUP BY 1, 2),
act AS (SELECT sku_id, week_start_date, CAST(sum(coalesce(units_sold, 0)) AS BIGINT) AS a FROM cur GROUP BY 1, 2),
log AS (
  SELECT fc.week_start_date, fc.sku_id, fc.forecasted_units, coalesce(act.a, 0) AS actual_units,
         round_even(abs(coalesce(act.a, 0) - fc.forecasted_units) * 100.0 / greatest(coalesce(act.a, 0), 1), 4)
           AS mape_contribution
  FROM fc LEFT JOIN act USING (sku_id, week_start_date)
  WHERE fc.week_start_date <= (SELECT l FROM L) AND fc.sku_id IN (SELECT sku_id FROM sku_master))
SELECT * FROM log
