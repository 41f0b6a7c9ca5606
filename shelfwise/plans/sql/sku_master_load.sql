SELECT sku_id, store_id, product_name, brand, category, unit_price, cost_price,
       CAST(coalesce(shelf_life_days, 365) AS INTEGER) AS shelf_life_days,
       CAST(coalesce(moq_from_supplier, 6) AS INTEGER) AS moq_from_supplier,
       CAST(coalesce(supplier_lead_time_days, 7) AS INTEGER) AS supplier_lead_time_days, is_active
FROM sku_master
