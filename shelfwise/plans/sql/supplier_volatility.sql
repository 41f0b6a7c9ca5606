WITH d AS (SELECT l.*, datediff('day', order_placed_date, actual_receipt_date) AS days FROM lead_time_log l
       WHERE order_placed_date IS NOT NULL AND actual_receipt_date IS NOT NULL
         AND sku_id IN (SELECT sku_id FROM sku_master))
SELECT m.brand, avg(days) AS mean_days, CAST(min(days) AS INTEGER) AS min_days,
       CAST(max(days) AS INTEGER) AS max_days, CAST(count(*) AS BIGINT) AS deliveries,
       CASE WHEN max(days) - min(days) > 5 THEN 'Volatile' WHEN max(days) - min(days) > 2 THEN 'Moderate'
            ELSE 'Tight' END AS volatility
FROM d JOIN sku_master m USING (sku_id) GROUP BY m.brand
