WITH cur AS (
  SELECT week_start_date, sku_id, outlet_id, units_sold, returns, promotional_flag, upload_id,
         CAST(loaded_at AS TIMESTAMP) AS loaded_at
  FROM (SELECT *, row_number() OVER (
          PARTITION BY week_start_date, sku_id, outlet_id
          ORDER BY loaded_at DESC, upload_id DESC, units_sold DESC NULLS LAST,
                   returns DESC NULLS LAST, promotional_flag DESC NULLS LAST) AS rn
        FROM sales_history)
  WHERE rn = 1),
skus AS (SELECT DISTINCT sku_id FROM cur), weeks AS (SELECT DISTINCT week_start_date FROM cur),
wk AS (SELECT s.sku_id, w.week_start_date, coalesce(sum(coalesce(c.units_sold, 0)), 0) AS units
       FROM skus s CROSS JOIN weeks w LEFT JOIN cur c ON c.sku_id = s.sku_id AND c.week_start_date = w.week_start_date
       GROUP BY 1, 2),
E AS (SELECT min(event_date) AS e FROM calendar_events WHERE event = 'Festival of Lamps 2023'),
P AS (SELECT min(event_date) AS p FROM calendar_events WHERE event = 'Festival of Lamps 2022'),
pre AS (SELECT week_start_date, row_number() OVER (ORDER BY week_start_date) AS pos,
               row_number() OVER (ORDER BY week_start_date DESC) AS rpos
        FROM weeks WHERE week_start_date >= (SELECT e FROM E) - INTERVAL 84 DAY AND week_start_date < (SELECT e FROM E)),
bl AS (
  SELECT wk.sku_id,
         greatest(coalesce(avg(units) FILTER (WHERE wk.week_start_date <= (SELECT e FROM E) + INTERVAL 14 DAY), 0), 1)
           AS overall_avg,
         CAST(count(pre.pos) AS INTEGER) AS pre_weeks,
         CASE WHEN count(pre.pos) >= 8 THEN avg(units) FILTER (WHERE pre.pos <= 8) END AS first8_avg,
         CASE WHEN count(pre.pos) >= 4 THEN avg(units) FILTER (WHERE pre.rpos <= 4) END AS last4_avg,
         avg(units) FILTER (WHERE wk.week_start_date >= (SELECT e FROM E)
                              AND wk.week_start_date <= (SELECT e FROM E) + INTERVAL 14 DAY) AS post_avg
  FROM wk LEFT JOIN pre USING (week_start_date) GROUP BY wk.sku_id)
SELECT sku_id, CAST(overall_avg AS DOUBLE) AS overall_avg, pre_weeks, first8_avg, last4_avg, post_avg FROM bl
