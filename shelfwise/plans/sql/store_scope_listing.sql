SELECT 'sku' AS entity, sku_id AS id, store_id, product_name AS name FROM sku_master
WHERE store_id IN ('ST-00-01')
UNION ALL
SELECT 'outlet', outlet_id, store_id, outlet_name FROM outlet_master WHERE store_id IN ('ST-00-01')
