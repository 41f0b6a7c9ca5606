WITH f AS (
  SELECT sku_id,
         CASE WHEN supplier_name IS NULL OR supplier_name = '' THEN brand ELSE supplier_name END AS supplier_name,
         CASE WHEN supplier_state IS NULL OR supplier_state = '' THEN 'Maharashtra' ELSE supplier_state END
           AS supplier_state,
         CASE WHEN supplier_gstin IS NULL OR supplier_gstin = '' THEN '27' || upper(substr(sha1(brand), 1, 13))
              ELSE supplier_gstin END AS supplier_gstin,
         CASE WHEN hsn_code IS NULL OR hsn_code = '' THEN
                CASE lower(category) WHEN 'personal_care' THEN '3401' WHEN 'household' THEN '3402'
                                     WHEN 'packaged_food' THEN '1905' ELSE '9999' END
              ELSE hsn_code END AS hsn_code,
         CAST(CASE WHEN gst_rate IS NULL OR gst_rate = 0 THEN 18 ELSE gst_rate END AS DECIMAL(5,2)) AS gst_rate,
         (supplier_name IS NULL OR supplier_name = '') OR (supplier_state IS NULL OR supplier_state = '')
           OR (supplier_gstin IS NULL OR supplier_gstin = '') OR (hsn_code IS NULL OR hsn_code = '')
           OR gst_rate IS NULL OR gst_rate = 0 AS changed
  FROM sku_master)
SELECT *, coalesce(supplier_name, '') <> '' AND coalesce(supplier_gstin, '') <> '' AND coalesce(hsn_code, '') <> ''
          AND coalesce(gst_rate > 0, false) AS po_ready
FROM f
