WITH first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY scan_id ORDER BY received_at) AS rn
                            FROM scans) WHERE rn = 1),
ok AS (SELECT f.*, m.sku_id AS msku, m.store_id AS mstore, m.shelf_life_days,
              regexp_replace(f.sku_code, '^\s+|\s+$', '', 'g') AS code
       FROM first f JOIN sku_master m ON m.sku_id = regexp_replace(f.sku_code, '^\s+|\s+$', '', 'g')
       WHERE regexp_replace(f.sku_code, '^\s+|\s+$', '', 'g') <> '' AND m.store_id = f.store_id),
b AS (SELECT scan_id, code AS sku_id, mstore AS store_id,
             'SCAN-' || right(code, 3) || '-' || strftime(CAST(scanned_at AS TIMESTAMP), '%m%d%H%M') AS batch_no,
             CAST(CAST(scanned_at AS TIMESTAMP) AS DATE) AS mfd_date,
             coalesce(batch_expiry, CAST(CAST(scanned_at AS TIMESTAMP) AS DATE)
                      + to_days(CAST(CASE WHEN shelf_life_days IS NULL OR shelf_life_days = 0 THEN 365
                                          ELSE shelf_life_days END AS INTEGER))) AS expiry_date,
             CAST(coalesce(qty_received, 1) AS INTEGER) AS qty_received,
             CAST(CAST(scanned_at AS TIMESTAMP) AS DATE) AS receipt_date
      FROM ok),
per AS (SELECT sku_id, sum(qty_received) AS q, max(receipt_date) AS last FROM b GROUP BY sku_id)
SELECT s.sku_id, CAST(s.warehouse_stock + coalesce(per.q, 0) AS BIGINT) AS warehouse_stock,
       coalesce(per.last, s.last_receipt_date) AS last_receipt_date, CAST(coalesce(per.q, 0) AS BIGINT) AS scanned_units
FROM stock_snapshot s LEFT JOIN per ON per.sku_id = s.sku_id
