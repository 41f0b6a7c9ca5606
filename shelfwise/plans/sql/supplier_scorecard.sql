WITH d AS (SELECT l.*, datediff('day', order_placed_date, actual_receipt_date) AS days FROM lead_time_log l
       WHERE order_placed_date IS NOT NULL AND actual_receipt_date IS NOT NULL
         AND sku_id IN (SELECT sku_id FROM sku_master)),
slt AS (SELECT d.sku_id, m.brand, m.moq_from_supplier AS moq, round_even(avg(days), 1) AS lead_time,
               round_even(quantile_cont(days, 0.8), 1) AS p80_lead_time,
               CAST(min(days) AS INTEGER) AS min_lt, CAST(max(days) AS INTEGER) AS max_lt,
               CAST(count(*) AS BIGINT) AS records
        FROM d JOIN sku_master m USING (sku_id) GROUP BY d.sku_id, m.brand, m.moq_from_supplier),
g AS (SELECT brand, CAST(count(*) AS BIGINT) AS sku_count, round_even(avg(lead_time), 1) AS avg_lt,
             CAST(round_even(min(lead_time), 0) AS INTEGER) AS min_lt,
             CAST(round_even(max(lead_time), 0) AS INTEGER) AS max_lt,
             CAST(round_even(avg(moq), 0) AS INTEGER) AS avg_moq FROM slt GROUP BY brand)
SELECT *, CASE WHEN avg_lt <= 3 THEN 'Excellent' WHEN avg_lt <= 5 THEN 'Good' WHEN avg_lt <= 7 THEN 'Average'
               ELSE 'Slow' END AS rating,
       CASE WHEN max_lt - min_lt > 5 THEN 'Volatile' WHEN max_lt - min_lt > 2 THEN 'Moderate' ELSE 'Tight' END
         AS spread
FROM g
