WITH cur AS (
  SELECT week_start_date, sku_id, outlet_id, units_sold, returns, promotional_flag, upload_id,
         CAST(loaded_at AS TIMESTAMP) AS loaded_at
  FROM (SELECT *, row_number() OVER (
          PARTITION BY week_start_date, sku_id, outlet_id
          ORDER BY loaded_at DESC, upload_id DESC, units_sold DESC NULLS LAST,
                   returns DESC NULLS LAST, promotional_flag DESC NULLS LAST) AS rn
        FROM sales_history)
  WHERE rn = 1),
w AS (SELECT week_start_date, row_number() OVER (ORDER BY week_start_date DESC) AS back
      FROM (SELECT DISTINCT week_start_date FROM cur)),
n AS (SELECT count(*) AS n FROM w),
sub AS (SELECT DISTINCT c.outlet_id, w.back FROM cur c JOIN w USING (week_start_date)
        WHERE coalesce(c.units_sold, 0) > 0 AND w.back <= 6),
agg AS (SELECT outlet_id, count(*) AS k, count(*) FILTER (WHERE back <= 2) AS q FROM sub GROUP BY 1)
SELECT o.outlet_id, o.outlet_name, o.city, o.area, CAST(a.k AS INTEGER) AS weeks_in_last6
FROM outlet_master o JOIN agg a ON a.outlet_id = o.outlet_id
WHERE a.k >= 3 AND a.q = 0 AND (SELECT n FROM n) >= 6
