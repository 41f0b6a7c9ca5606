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
  FROM wk LEFT JOIN pre USING (week_start_date) GROUP BY wk.sku_id),
sg AS (SELECT sku_id, CASE WHEN pre_weeks >= 12 AND first8_avg > 0 THEN last4_avg / first8_avg END AS surge,
              post_avg, last4_avg FROM bl),
sg2 AS (SELECT sku_id, surge,
               CASE WHEN surge IS NOT NULL AND post_avg IS NOT NULL AND last4_avg > 0 THEN post_avg / last4_avg END
                 AS revert FROM sg),
sg3 AS (SELECT sku_id, surge, revert,
               coalesce(surge >= 1.4 AND surge <= 2.4 AND revert <= 0.85, false) AS capped_surge FROM sg2),
pr AS (
  SELECT wk.sku_id,
         avg(units) FILTER (WHERE week_start_date BETWEEN (SELECT p FROM P) - INTERVAL 14 DAY
                                                      AND (SELECT p FROM P) + INTERVAL 14 DAY) AS prior_avg,
         avg(units) FILTER (WHERE NOT (week_start_date BETWEEN (SELECT p FROM P) - INTERVAL 14 DAY
                                                           AND (SELECT p FROM P) + INTERVAL 14 DAY)
                              AND NOT (week_start_date BETWEEN (SELECT e FROM E) - INTERVAL 14 DAY
                                                           AND (SELECT e FROM E) + INTERVAL 14 DAY)) AS nrm
  FROM wk GROUP BY wk.sku_id),
pr2 AS (SELECT pr.sku_id, pr.prior_avg, CAST(coalesce(pr.nrm, bl.overall_avg) AS DOUBLE) AS normal_avg
        FROM pr JOIN bl USING (sku_id)),
pr3 AS (SELECT *, CASE WHEN prior_avg IS NOT NULL AND normal_avg > 0 THEN prior_avg / normal_avg END AS ratio FROM pr2),
cv AS (
  SELECT bl.sku_id, t.sku_id IS NOT NULL AS tested,
         CASE WHEN t.sku_id IS NOT NULL THEN CAST(t.warehouse_stock AS BIGINT) + t.in_transit_qty END AS avail,
         CASE WHEN bl.pre_weeks >= 8 THEN bl.first8_avg ELSE bl.overall_avg END AS base
  FROM bl LEFT JOIN (SELECT * FROM stock_snapshot WHERE sku_id IN (SELECT sku_id FROM sku_master)) t
    ON t.sku_id = bl.sku_id),
cv2 AS (SELECT sku_id, avail,
               CASE WHEN tested THEN CASE WHEN base > 0 THEN avail / base ELSE 99.0 END END AS weeks_cover FROM cv)
SELECT sku_id, avail, CAST(weeks_cover AS DOUBLE) AS weeks_cover, coalesce(weeks_cover < 1.5, false) AS inventory_low
FROM cv2
