WITH d AS (SELECT l.*, datediff('day', order_placed_date, actual_receipt_date) AS days FROM lead_time_log l
       WHERE order_placed_date IS NOT NULL AND actual_receipt_date IS NOT NULL
         AND sku_id IN (SELECT sku_id FROM sku_master)),
slt AS (SELECT d.sku_id, m.brand, m.moq_from_supplier AS moq, round_even(avg(days), 1) AS lead_time,
               round_even(quantile_cont(days, 0.8), 1) AS p80_lead_time,
               CAST(min(days) AS INTEGER) AS min_lt, CAST(max(days) AS INTEGER) AS max_lt,
               CAST(count(*) AS BIGINT) AS records
        FROM d JOIN sku_master m USING (sku_id) GROUP BY d.sku_id, m.brand, m.moq_from_supplier)
SELECT * FROM slt
