WITH d AS (SELECT l.*, datediff('day', order_placed_date, actual_receipt_date) AS days FROM lead_time_log l
       WHERE order_placed_date IS NOT NULL AND actual_receipt_date IS NOT NULL
         AND sku_id IN (SELECT sku_id FROM sku_master)),
a AS (SELECT round_even(coalesce(avg(days), 7), 1) AS avg_lead_time,
             round_even(coalesce(quantile_cont(days, 0.8), 9), 1) AS p80_lead_time,
             CAST(count(*) AS BIGINT) AS deliveries FROM d)
SELECT avg_lead_time, p80_lead_time, round_even(p80_lead_time * 1.3, 1) AS festive_lead_time, deliveries FROM a
