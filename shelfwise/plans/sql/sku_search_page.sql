WITH m AS (
  SELECT sku_id, product_name, category, row_number() OVER (ORDER BY sku_id) AS position FROM sku_master
  WHERE (contains(lower(product_name), 'shampoo') OR contains(lower(sku_id), 'shampoo'))
    AND category = 'personal_care')
SELECT CAST(position AS INTEGER) AS position, sku_id, product_name, category FROM m
WHERE position BETWEEN 26 AND 50
