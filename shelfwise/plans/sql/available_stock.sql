-- Stock available for planning.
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
SELECT sku_id, available FROM avail
