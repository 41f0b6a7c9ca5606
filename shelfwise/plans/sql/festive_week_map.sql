-- Each event mapped to the earliest sales week within 3 days; last calendar row wins.
WITH cur AS (
  SELECT week_start_date, sku_id, outlet_id, units_sold, returns, promotional_flag, upload_id,
         CAST(loaded_at AS TIMESTAMP) AS loaded_at
  FROM (SELECT *, row_number() OVER (
          PARTITION BY week_start_date, sku_id, outlet_id
          ORDER BY loaded_at DESC, upload_id DESC, units_sold DESC NULLS LAST,
                   returns DESC NULLS LAST, promotional_flag DESC NULLS LAST) AS rn
        FROM sales_history)
  WHERE rn = 1),
w AS (SELECT DISTINCT week_start_date FROM cur),
m AS (SELECT c.row_no, c.event, c.demand_impact, min(w.week_start_date) AS week_start_date
      FROM calendar_events c JOIN w ON abs(datediff('day', c.event_date, w.week_start_date)) <= 3
      GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY week_start_date ORDER BY row_no DESC) AS rn FROM m)
SELECT week_start_date, event,
       CAST(CASE WHEN demand_impact IN ('Very High', 'High') THEN 3
                 WHEN demand_impact = 'Medium' THEN 2 ELSE 1 END AS INTEGER) AS impact_score
FROM r WHERE rn = 1
