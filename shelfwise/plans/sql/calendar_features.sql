WITH cur AS (
  SELECT week_start_date, sku_id, outlet_id, units_sold, returns, promotional_flag, upload_id,
         CAST(loaded_at AS TIMESTAMP) AS loaded_at
  FROM (SELECT *, row_number() OVER (
          PARTITION BY week_start_date, sku_id, outlet_id
          ORDER BY loaded_at DESC, upload_id DESC, units_sold DESC NULLS LAST,
                   returns DESC NULLS LAST, promotional_flag DESC NULLS LAST) AS rn
        FROM sales_history)
  WHERE rn = 1),
weeks AS (SELECT DISTINCT week_start_date FROM cur),
skus AS (SELECT DISTINCT sku_id FROM cur),
outs AS (SELECT DISTINCT outlet_id FROM cur),
grid AS (
  SELECT w.week_start_date, s.sku_id, o.outlet_id,
         CAST(coalesce(c.units_sold, 0) AS INTEGER) AS units_sold,
         CAST(coalesce(c.returns, 0) AS INTEGER) AS returns,
         CAST(coalesce(c.promotional_flag, 0) AS INTEGER) AS promotional_flag,
         c.sku_id IS NOT NULL AS was_observed
  FROM weeks w CROSS JOIN skus s CROSS JOIN outs o
  LEFT JOIN cur c ON c.week_start_date = w.week_start_date AND c.sku_id = s.sku_id
                 AND c.outlet_id = o.outlet_id),
ow AS (SELECT outlet_id, week_start_date, sum(units_sold) AS u FROM grid GROUP BY 1, 2),
rep AS (SELECT outlet_id, count(*) FILTER (WHERE u > 0) AS wr FROM ow GROUP BY 1),
sold AS (SELECT outlet_id, sku_id, count(*) FILTER (WHERE units_sold > 0) AS ws FROM grid GROUP BY 1, 2),
freq AS (SELECT s.outlet_id, s.sku_id,
                CASE WHEN r.wr > 0 THEN s.ws / r.wr ELSE 0.0 END AS f
         FROM sold s JOIN rep r USING (outlet_id)),
low AS (SELECT DISTINCT s.sku_id FROM stock_snapshot s LEFT JOIN sku_master m ON s.sku_id = m.sku_id
        WHERE s.warehouse_stock < CASE WHEN m.moq_from_supplier > 0 THEN m.moq_from_supplier ELSE 20 END),
fest AS (SELECT DISTINCT wk FROM (
           SELECT c.row_no, min(w.week_start_date) AS wk
           FROM calendar_events c JOIN weeks w ON abs(datediff('day', c.event_date, w.week_start_date)) <= 3
           GROUP BY 1)),
promo AS (SELECT DISTINCT w.week_start_date AS wk FROM weeks w JOIN promotions p
          ON w.week_start_date BETWEEN p.start_date AND p.end_date),
special AS (SELECT wk FROM fest UNION SELECT wk FROM promo),
cls AS (SELECT g.week_start_date, g.sku_id, g.outlet_id, g.units_sold, g.returns, g.promotional_flag,
       g.was_observed,
       CASE
         WHEN g.was_observed AND g.units_sold > 0 THEN 'observed'
         WHEN ow.u = 0 THEN 'missing_data'
         WHEN low.sku_id IS NOT NULL AND g.units_sold = 0 THEN 'stockout_gap'
         WHEN fr.f > 0.6 THEN 'true_zero'
         WHEN fr.f < 0.2 THEN 'missing_data'
         WHEN sp.wk IS NOT NULL THEN 'true_zero'
         WHEN om.channel IN ('kirana', 'informal') THEN 'missing_data'
         WHEN om.channel IN ('supermarket', 'modern_trade') THEN 'true_zero'
         WHEN om.channel = 'medical' THEN
           CASE WHEN sm.category IN ('pharmaceutical', 'healthcare', 'personal_care')
                THEN 'true_zero' ELSE 'missing_data' END
         ELSE 'uncertain_excluded' END AS row_classification
FROM grid g
JOIN ow ON ow.outlet_id = g.outlet_id AND ow.week_start_date = g.week_start_date
JOIN freq fr ON fr.outlet_id = g.outlet_id AND fr.sku_id = g.sku_id
LEFT JOIN low ON low.sku_id = g.sku_id
LEFT JOIN special sp ON sp.wk = g.week_start_date
LEFT JOIN outlet_master om ON om.outlet_id = g.outlet_id
LEFT JOIN sku_master sm ON sm.sku_id = g.sku_id
),
kept AS (SELECT * FROM cls WHERE row_classification NOT IN ('missing_data', 'uncertain_excluded')),
per AS (SELECT sku_id, week_start_date, sum(units_sold) AS units, sum(returns) AS returns,
               max(promotional_flag) AS promotional_flag FROM kept GROUP BY 1, 2),
sw AS (SELECT week_start_date, row_number() OVER (ORDER BY week_start_date) AS week_num
       FROM (SELECT DISTINCT week_start_date FROM per)),
ser AS (SELECT s.sku_id, sw.week_start_date, CAST(sw.week_num AS INTEGER) AS week_num,
               CAST(coalesce(p.units, 0) AS BIGINT) AS units, CAST(coalesce(p.returns, 0) AS BIGINT) AS returns,
               CAST(coalesce(p.promotional_flag, 0) AS INTEGER) AS promotional_flag
        FROM (SELECT DISTINCT sku_id FROM per) s CROSS JOIN sw
        LEFT JOIN per p ON p.sku_id = s.sku_id AND p.week_start_date = sw.week_start_date),
fut AS (SELECT CAST((SELECT max(week_start_date) FROM sw) + to_days(CAST(7 * h AS INTEGER)) AS DATE) AS week_start_date
        FROM range(1, 7) t(h)),
allw AS (SELECT week_start_date FROM sw UNION SELECT week_start_date FROM fut),
rt AS (SELECT sku_id, CAST((SELECT count(*) FROM sw) AS INTEGER) AS n_weeks,
              CAST(count(*) FILTER (WHERE units > 0) AS INTEGER) AS nonzero_weeks,
              CAST(least(96, (SELECT count(*) FROM sw) - 8) AS INTEGER) AS train_end_week
       FROM ser GROUP BY sku_id),
hit AS (SELECT a.week_start_date, arg_max(c.demand_impact, c.row_no) AS imp, count(*) AS n
        FROM allw a JOIN calendar_events c ON abs(datediff('day', c.event_date, a.week_start_date)) <= 3
        GROUP BY 1)
SELECT a.week_start_date, CAST(weekofyear(a.week_start_date) AS INTEGER) AS iso_week,
       CAST(month(a.week_start_date) AS INTEGER) AS month, CAST(quarter(a.week_start_date) AS INTEGER) AS quarter,
       CAST(CASE WHEN h.n > 0 THEN 1 ELSE 0 END AS INTEGER) AS is_festive,
       CAST(CASE WHEN h.n IS NULL THEN 0 WHEN h.imp IN ('Very High', 'High') THEN 3 WHEN h.imp = 'Medium' THEN 2
                 ELSE 1 END AS INTEGER) AS impact_score
FROM allw a LEFT JOIN hit h USING (week_start_date)
