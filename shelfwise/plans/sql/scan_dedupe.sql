WITH r AS (SELECT *, row_number() OVER (PARTITION BY scan_id ORDER BY received_at) AS rn,
                  count(*) OVER (PARTITION BY scan_id) AS copies,
                  min(received_at) OVER (PARTITION BY scan_id) AS first_received_at FROM scans)
SELECT scan_id, sku_code, qty_received, batch_expiry, CAST(scanned_at AS TIMESTAMP) AS scanned_at, store_id,
       CAST(first_received_at AS TIMESTAMP) AS first_received_at, CAST(copies AS BIGINT) AS copies
FROM r WHERE rn = 1
