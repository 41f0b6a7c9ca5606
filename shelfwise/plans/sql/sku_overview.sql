-- One wide row per planned SKU: plan, segment classes, forecast error, stockout score, supplier.
SELECT rp.sku_id, rp.product_name, rp.final_reorder_qty, rp.weeks_of_stock, rp.flags,
       seg.movement_class, seg.abc_class, g.mape, sc.stockout_score, m.supplier_name
FROM (
-- The weekly reorder plan.
WITH latest AS (
  SELECT DISTINCT * FROM forecast_runs
  WHERE run_date = (SELECT max(run_date) FROM forecast_runs)),
ctx AS (
  SELECT t.today, (SELECT count(*) FROM calendar_events c
                   WHERE c.event_date BETWEEN t.today - INTERVAL 10 DAY AND t.today + INTERVAL 31 DAY)
                  AS events_in_window
  FROM (SELECT min(week_start_date) AS today FROM latest) t),
skl AS (
  SELECT sku_id, product_name, category, unit_price, cost_price,
         coalesce(shelf_life_days, 365) AS shelf, coalesce(moq_from_supplier, 6) AS moq_raw,
         coalesce(supplier_lead_time_days, 7) AS lead
  FROM sku_master),
inv AS (
  SELECT s.sku_id, s.warehouse_stock, coalesce(s.in_transit_qty, 0) AS in_transit_qty,
         coalesce(s.committed_qty, 0) AS committed_qty
  FROM stock_snapshot s WHERE s.sku_id IN (SELECT sku_id FROM sku_master)),
usable AS (
  SELECT b.sku_id,
         CAST(sum(CASE WHEN b.expiry_date > (SELECT today FROM ctx) + to_days(CAST(coalesce(k.lead, 7) AS INTEGER))
                       THEN coalesce(b.qty_received, 0) ELSE 0 END) AS BIGINT) AS usable_qty,
         min(CASE WHEN b.expiry_date >= (SELECT today FROM ctx) THEN b.expiry_date END) AS earliest_expiry
  FROM (SELECT DISTINCT * FROM batch_receipts) b LEFT JOIN skl k ON k.sku_id = b.sku_id
  GROUP BY b.sku_id),
avail AS (
  SELECT i.sku_id,
         CAST(greatest(0, coalesce(u.usable_qty, i.warehouse_stock) + i.in_transit_qty - i.committed_qty) AS BIGINT)
           AS available,
         u.earliest_expiry
  FROM inv i LEFT JOIN usable u ON u.sku_id = i.sku_id),
f AS (
  SELECT sku_id, week_start_date, CAST(forecasted_units AS BIGINT) AS fu, mape_score,
         row_number() OVER (PARTITION BY sku_id ORDER BY week_start_date) AS k
  FROM latest),
cum AS (
  SELECT *, sum(fu) OVER (PARTITION BY sku_id ORDER BY k ROWS UNBOUNDED PRECEDING) AS c FROM f),
vec AS (
  SELECT sku_id, sum(fu) AS ftot, max(mape_score) AS mape, max(k) AS nk,
         max(CASE WHEN k = (SELECT max(k) FROM f f2 WHERE f2.sku_id = f.sku_id) THEN fu END) AS f6
  FROM f GROUP BY sku_id),
base AS (
  SELECT v.*, a.available, a.earliest_expiry, s.product_name, s.category, s.unit_price, s.cost_price,
         s.shelf, s.lead, CASE WHEN s.moq_raw <= 0 THEN 1 ELSE s.moq_raw END AS moq,
         (SELECT today FROM ctx) AS today, (SELECT events_in_window FROM ctx) > 0 AS festive
  FROM vec v JOIN avail a ON a.sku_id = v.sku_id JOIN skl s ON s.sku_id = v.sku_id),
proj AS (
  SELECT b.*,
         (SELECT min(k) FROM cum WHERE cum.sku_id = b.sku_id AND cum.c > b.available) AS stockout_week,
         coalesce((SELECT min(k) FROM cum WHERE cum.sku_id = b.sku_id AND cum.c >= b.available), 6)
           AS weeks_to_sell
  FROM base b),
proj2 AS (
  SELECT *,
         CASE WHEN stockout_week IS NOT NULL THEN 7.0 * stockout_week
              ELSE 42 + (available - ftot) / greatest(CASE WHEN f6 > 0 THEN f6 / 7 ELSE 0.1 END, 0.1) END
           AS days_of_stock
  FROM proj),
dem AS (
  SELECT p.*,
         CASE WHEN p.mape IS NULL THEN 1.5 WHEN p.mape < 10 THEN 0.5 WHEN p.mape <= 20 THEN 1.0 ELSE 2.0 END
           * CASE WHEN p.festive THEN 1.5 ELSE 1.0 END AS safety_weeks,
         CAST(floor(CASE WHEN p.lead <= 0 THEN 0
              WHEN p.lead // 7 >= 6 THEN p.ftot + p.f6 / 7 * (p.lead - 42)
              ELSE coalesce((SELECT sum(fu) FROM f WHERE f.sku_id = p.sku_id AND f.k <= p.lead // 7), 0)
                   + coalesce((SELECT fu FROM f WHERE f.sku_id = p.sku_id AND f.k = p.lead // 7 + 1), 0)
                     * (p.lead % 7) / 7 END) AS BIGINT) AS lt_demand,
         greatest(CAST(floor(CASE WHEN p.shelf <= 0 THEN 0
              WHEN p.shelf // 7 >= 6 THEN p.ftot + p.f6 / 7 * (p.shelf - 42)
              ELSE coalesce((SELECT sum(fu) FROM f WHERE f.sku_id = p.sku_id AND f.k <= p.shelf // 7), 0)
                   + coalesce((SELECT fu FROM f WHERE f.sku_id = p.sku_id AND f.k = p.shelf // 7 + 1), 0)
                     * (p.shelf % 7) / 7 END) AS BIGINT), p.moq) AS shelf_life_max
  FROM proj2 p),
qty AS (
  SELECT d.*, CAST(floor(d.ftot / 6 * d.safety_weeks) AS BIGINT) AS safety_stock,
         round_even(d.days_of_stock / 7, 1) AS weeks_of_stock
  FROM dem d),
qty2 AS (
  SELECT q.*, greatest(0, q.ftot + q.safety_stock + q.lt_demand - q.available) AS raw_reorder_qty FROM qty q),
qty3 AS (
  SELECT q.*,
         CASE WHEN q.ftot = 0 OR q.weeks_of_stock > 18 OR q.raw_reorder_qty = 0 THEN 0
              WHEN ceil(q.raw_reorder_qty / q.moq) * q.moq > q.shelf_life_max
                THEN floor(q.shelf_life_max / q.moq) * q.moq
              ELSE ceil(q.raw_reorder_qty / q.moq) * q.moq END AS final_reorder_qty
  FROM qty2 q),
flagged AS (
  SELECT q.*,
         list_filter([
           CASE WHEN q.ftot = 0 THEN 'DEAD_STOCK' END,
           CASE WHEN q.ftot <> 0 AND q.weeks_of_stock > 18 THEN 'OVERSTOCK_RISK' END,
           CASE WHEN q.ftot <> 0 AND NOT q.weeks_of_stock > 18
                 AND q.stockout_week <= ceil(q.lead / 7) + 2 THEN 'STOCKOUT_RISK' END,
           CASE WHEN q.earliest_expiry IS NOT NULL AND q.available > 0
                 AND datediff('day', q.today, q.earliest_expiry) < 7 * q.weeks_to_sell THEN 'EXPIRY_ALERT' END,
           CASE WHEN q.final_reorder_qty > 0 AND q.final_reorder_qty >= 0.9 * q.shelf_life_max
                THEN 'SHELF_LIFE_CONSTRAINED' END,
           CASE WHEN q.shelf < 90 THEN 'PERISHABLE' END], lambda x: x IS NOT NULL) AS fl
  FROM qty3 q),
plan AS (
  SELECT f.*, CASE WHEN len(f.fl) = 0 THEN ['OK'] ELSE f.fl END AS flags FROM flagged f)
SELECT sku_id, product_name, category, available, CAST(ftot AS BIGINT) AS forecast_6w, weeks_of_stock,
       safety_stock, lt_demand, CAST(shelf_life_max AS BIGINT) AS shelf_life_max,
       CAST(final_reorder_qty AS BIGINT) AS final_reorder_qty,
       CAST(round_even(final_reorder_qty * cost_price, 0) AS BIGINT) AS order_value,
       CAST(CASE WHEN list_contains(flags, 'STOCKOUT_RISK') THEN round_even(ftot * unit_price, 0) ELSE 0 END AS BIGINT)
         AS revenue_at_risk,
       CAST(CASE WHEN weeks_of_stock > 18 THEN round_even(greatest(0, available - ftot) * cost_price, 0) ELSE 0 END
            AS BIGINT) AS overstock_value,
       CAST(today + to_days(CAST(lead AS INTEGER)) AS DATE) AS delivery_date,
       CAST(today + to_days(CAST(7 * stockout_week AS INTEGER)) AS DATE) AS stockout_date,
       earliest_expiry, CAST(datediff('day', today, earliest_expiry) AS INTEGER) AS days_to_expiry,
       mape AS mape_pct, flags
FROM plan
) rp
LEFT JOIN (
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
  FROM ab CROSS JOIN q)
SELECT * FROM seg
) seg ON seg.sku_id = rp.sku_id
LEFT JOIN (
WITH latest AS (SELECT DISTINCT * FROM forecast_runs WHERE run_date = (SELECT max(run_date) FROM forecast_runs)),
per_sku AS (SELECT sku_id, max(mape_score) AS mape, max(model_used) AS model_used FROM latest GROUP BY sku_id)
SELECT sku_id, model_used, mape,
       CASE WHEN mape > 30 THEN 'low_confidence' WHEN mape > 15 THEN 'medium' ELSE 'high' END AS confidence
FROM per_sku
) g ON g.sku_id = rp.sku_id
LEFT JOIN (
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
               CASE WHEN tested THEN CASE WHEN base > 0 THEN avail / base ELSE 99.0 END END AS weeks_cover FROM cv),
lst AS (SELECT promo_id, promo_name, start_date, end_date, trim(unnest(string_split(sku_ids, ','))) AS sku_id
        FROM promotions WHERE sku_ids IS NOT NULL),
hit AS (SELECT sku_id, arg_min(promo_name, promo_id) AS promo_name FROM lst
        WHERE start_date <= (SELECT e FROM E) AND end_date >= (SELECT e FROM E) GROUP BY sku_id),
po AS (SELECT bl.sku_id, hit.promo_name IS NOT NULL AS promo_overlap, hit.promo_name
       FROM bl LEFT JOIN hit USING (sku_id)),
sc AS (
  SELECT bl.sku_id, m.product_name, m.brand, m.category,
         CASE WHEN s.capped_surge THEN 3 ELSE 0 END
         + CASE WHEN NOT s.capped_surge AND coalesce(s.surge > 2.4, false) THEN 2 ELSE 0 END
         + CASE WHEN coalesce(p.ratio > 1.25, false) THEN 2 ELSE 0 END
         + CASE WHEN coalesce(c.weeks_cover < 1.5, false) THEN 2 ELSE 0 END
         + CASE WHEN po.promo_overlap THEN 1 ELSE 0 END AS score,
         list_filter([CASE WHEN s.capped_surge THEN 'capped_surge' END,
                      CASE WHEN NOT s.capped_surge AND coalesce(s.surge > 2.4, false) THEN 'demand_surge' END,
                      CASE WHEN coalesce(p.ratio > 1.25, false) THEN 'prior_event_pattern' END,
                      CASE WHEN coalesce(c.weeks_cover < 1.5, false) THEN 'inventory_low' END,
                      CASE WHEN po.promo_overlap THEN 'promo_overlap' END], lambda x: x IS NOT NULL) AS sigs,
         round_even(bl.overall_avg, 1) AS avg_weekly_sales
  FROM bl JOIN sg3 s USING (sku_id) JOIN pr3 p USING (sku_id) JOIN cv2 c USING (sku_id) JOIN po USING (sku_id)
  LEFT JOIN sku_master m ON m.sku_id = bl.sku_id),
rk AS (SELECT *, row_number() OVER (ORDER BY score DESC, sku_id) AS rank FROM sc)
SELECT sku_id, product_name, brand, category, CAST(score AS INTEGER) AS stockout_score,
       CASE WHEN len(sigs) = 0 THEN 'none' ELSE array_to_string(sigs, '|') END AS signals_triggered,
       CAST(len(sigs) AS INTEGER) AS signal_count,
       CASE WHEN score >= 8 THEN 'High' WHEN score >= 5 THEN 'Medium' ELSE 'Low' END AS confidence,
       CAST(avg_weekly_sales AS DOUBLE) AS avg_weekly_sales, CAST(rank AS INTEGER) AS rank, rank <= 14 AS in_top_k
FROM rk
) sc ON sc.sku_id = rp.sku_id
LEFT JOIN sku_master m ON m.sku_id = rp.sku_id
