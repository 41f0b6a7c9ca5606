-- SKUs likely to run out at the next big event, from the loads that had arrived by the planning date.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (
          PARTITION BY week_start_date, sku_id, outlet_id
          ORDER BY loaded_at DESC, upload_id DESC, units_sold DESC NULLS LAST) AS rn
        FROM sales_history WHERE loaded_at < '2024-12-30')
  WHERE rn = 1),
weeks AS (SELECT week_start_date, row_number() OVER (ORDER BY week_start_date DESC) AS back
          FROM (SELECT DISTINCT week_start_date FROM cur)),
wk AS (SELECT s.sku_id, w.week_start_date, w.back, coalesce(sum(coalesce(c.units_sold, 0)), 0) AS units
       FROM (SELECT DISTINCT sku_id FROM cur) s CROSS JOIN weeks w
       LEFT JOIN cur c ON c.sku_id = s.sku_id AND c.week_start_date = w.week_start_date GROUP BY ALL),
e AS (SELECT min(event_date) AS e FROM calendar_events WHERE event = 'Spring Colours Day 2025'),
p AS (SELECT min(event_date) AS p FROM calendar_events WHERE event = 'Spring Colours Day 2024'),
demand AS (
  SELECT sku_id,
         CASE WHEN count(*) >= 12 THEN avg(units) FILTER (WHERE back BETWEEN 5 AND 12) END AS first8,
         CASE WHEN count(*) >= 12 THEN avg(units) FILTER (WHERE back <= 4) END AS last4,
         avg(units) FILTER (WHERE abs(date_diff('day', p, week_start_date)) <= 14) AS prior,
         avg(units) FILTER (WHERE abs(date_diff('day', p, week_start_date)) > 14) AS normal
  FROM wk CROSS JOIN p GROUP BY sku_id),
promoted AS (
  SELECT DISTINCT sku_id FROM (
    SELECT trim(unnest(string_split(sku_ids, ','))) AS sku_id, start_date, end_date FROM promotions)
  WHERE (SELECT e FROM e) BETWEEN start_date AND end_date),
tests AS (
  SELECT d.sku_id,
         coalesce(first8 > 0 AND last4 / first8 > 2.4, false) AS demand_surge,
         coalesce(normal > 0 AND prior / normal > 1.25, false) AS prior_event_pattern,
         coalesce(first8 > 0 AND (warehouse_stock + in_transit_qty) / first8 < 1.5, false) AS inventory_low,
         r.sku_id IS NOT NULL AS promo_overlap
  FROM demand d LEFT JOIN stock_snapshot s ON s.sku_id = d.sku_id LEFT JOIN promoted r ON r.sku_id = d.sku_id),
scored AS (SELECT *, CAST(2 * demand_surge::INT + 2 * prior_event_pattern::INT + 2 * inventory_low::INT
                          + promo_overlap::INT AS INTEGER) AS stockout_score FROM tests)
SELECT *, CAST(row_number() OVER (ORDER BY stockout_score DESC, sku_id) AS INTEGER) AS rank FROM scored
