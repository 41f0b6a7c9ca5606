WITH n AS (SELECT count(*) AS total FROM outlet_master)
SELECT 'city' AS dimension, city AS value, CAST(count(*) AS BIGINT) AS outlets,
       count(*) * 100.0 / (SELECT total FROM n) AS share_pct FROM outlet_master GROUP BY city
UNION ALL
SELECT 'channel', channel, CAST(count(*) AS BIGINT), count(*) * 100.0 / (SELECT total FROM n)
FROM outlet_master GROUP BY channel
UNION ALL
SELECT 'all', NULL, CAST(count(*) AS BIGINT), 100.0 FROM outlet_master
