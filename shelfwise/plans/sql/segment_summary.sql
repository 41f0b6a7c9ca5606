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
nm AS (SELECT sku_id, week_start_date, sum(units_sold) AS u FROM cls WHERE row_classification <> 'missing_data'
       GROUP BY 1, 2),
W AS (SELECT DISTINCT week_start_date FROM nm),
fw AS (SELECT DISTINCT wk FROM (SELECT c.row_no, min(W.week_start_date) AS wk FROM calendar_events c
       JOIN W ON abs(datediff('day', c.event_date, W.week_start_date)) <= 3 GROUP BY 1)),
st AS (SELECT nm.sku_id, avg(u) AS mean, count(*) AS n, count(*) FILTER (WHERE u > 0) AS wp, stddev_samp(u) AS sd,
              avg(u) FILTER (WHERE fw.wk IS NOT NULL) AS fm, avg(u) FILTER (WHERE fw.wk IS NULL) AS om,
              sum(CASE WHEN nm.week_start_date >= (SELECT max(week_start_date) FROM W) - INTERVAL 56 DAY THEN u
                       ELSE 0 END) AS l8, sum(u) AS tot
       FROM nm LEFT JOIN fw ON fw.wk = nm.week_start_date GROUP BY nm.sku_id),
prof AS (
  SELECT m.sku_id, m.product_name, m.brand, m.category,
         round_even(coalesce(st.mean, 0), 1) AS avg_weekly_sales,
         CAST(coalesce(st.wp, 0) AS INTEGER) AS weeks_present,
         round_even(coalesce(st.wp, 0) / (SELECT count(*) FROM W), 2) AS presence_pct,
         CAST(CASE WHEN coalesce(st.mean, 0) = 0 THEN 0.0 WHEN st.n = 1 THEN NULL
                   ELSE round_even(st.sd / st.mean, 2) END AS DOUBLE) AS cv_score,
         CASE WHEN coalesce(st.om, coalesce(st.mean, 0)) = 0 THEN 0.0
              ELSE round_even(coalesce(st.fm, 0) / coalesce(st.om, coalesce(st.mean, 0)), 2) END
           AS festive_sensitivity_score,
         CAST(coalesce(st.l8, 0) AS BIGINT) AS last_8w_sales,
         CAST(round_even(coalesce(st.tot, 0) * m.unit_price, 0) AS BIGINT) AS total_revenue
  FROM sku_master m LEFT JOIN st ON st.sku_id = m.sku_id),
q AS (SELECT quantile_cont(avg_weekly_sales, 0.25) AS p25, quantile_cont(avg_weekly_sales, 0.75) AS p75 FROM prof),
tot AS (SELECT sum(total_revenue) AS t FROM prof),
ab AS (SELECT p.*, sum(coalesce(total_revenue, 0)) OVER (ORDER BY total_revenue DESC NULLS LAST, sku_id
                                                         ROWS UNBOUNDED PRECEDING) AS cum FROM prof p),
seg AS (
  SELECT ab.sku_id, ab.product_name, ab.brand, ab.category, ab.avg_weekly_sales, ab.weeks_present, ab.presence_pct,
         ab.cv_score, ab.festive_sensitivity_score, ab.last_8w_sales, ab.total_revenue,
         CASE WHEN coalesce(ab.last_8w_sales = 0, false) THEN 'dead_stock'
              WHEN coalesce(ab.cv_score > 0.6 AND ab.festive_sensitivity_score > 2, false) THEN 'seasonal'
              WHEN coalesce(ab.avg_weekly_sales > q.p75 AND ab.presence_pct > 0.7, false) THEN 'fast_mover'
              WHEN coalesce(ab.avg_weekly_sales < q.p25, false) OR coalesce(ab.presence_pct < 0.3, false)
                THEN 'slow_mover'
              ELSE 'fast_mover' END AS movement_class,
         CASE WHEN ab.total_revenue IS NULL THEN 'C'
              WHEN ab.cum * 100.0 / (SELECT t FROM tot) <= 70 THEN 'A'
              WHEN ab.cum * 100.0 / (SELECT t FROM tot) <= 90 THEN 'B' ELSE 'C' END AS abc_class,
         CAST(rank() OVER (ORDER BY ab.avg_weekly_sales DESC) AS INTEGER) AS sales_velocity_rank
  FROM ab CROSS JOIN q),
classes(kind, class_name) AS (VALUES ('movement', 'fast_mover'), ('movement', 'slow_mover'), ('movement', 'seasonal'),
                                 ('movement', 'dead_stock'), ('abc', 'A'), ('abc', 'B'), ('abc', 'C')),
t AS (SELECT sum(total_revenue) AS t FROM seg)
SELECT c.kind, c.class_name,
       CAST((SELECT count(*) FROM seg s WHERE (c.kind = 'movement' AND s.movement_class = c.class_name)
                                      OR (c.kind = 'abc' AND s.abc_class = c.class_name)) AS BIGINT) AS sku_count,
       CASE WHEN c.kind = 'abc' THEN CAST(coalesce((SELECT sum(total_revenue) FROM seg s
                                                    WHERE s.abc_class = c.class_name), 0) AS BIGINT) END AS revenue,
       CASE WHEN c.kind = 'abc' AND (SELECT t FROM t) <> 0 THEN
         coalesce((SELECT sum(total_revenue) FROM seg s WHERE s.abc_class = c.class_name), 0) * 100.0 / (SELECT t FROM t)
       END AS revenue_share
FROM classes c
