WITH g AS (
  SELECT upload_id, max(header) AS header, count(*) AS n,
         bool_or(week_start_date IS NOT NULL AND NOT (regexp_matches(trim(week_start_date), '^\d{4}-\d{2}-\d{2}$')
                 AND try_strptime(trim(week_start_date), '%Y-%m-%d') IS NOT NULL)) AS bad_date,
         max(filename) AS filename, max(uploaded_at) AS uploaded_at
  FROM upload_rows GROUP BY upload_id),
gate AS (
  SELECT *, CASE WHEN header IS NULL THEN 'PARSE_ERROR'
                 WHEN NOT list_has_all(list_transform(string_split(header, ','), lambda x: trim(x)),
                                       ['week_start_date', 'sku_id', 'outlet_id', 'units_sold'])
                   THEN 'MISSING_COLUMNS'
                 WHEN bad_date THEN 'INVALID_DATE_FORMAT' END AS file_error
  FROM g),
r AS (
  SELECT u.*, gate.file_error,
         row_number() OVER (PARTITION BY u.upload_id, trim(u.week_start_date), u.sku_id, u.outlet_id
                            ORDER BY u.row_no) > 1 AS dup,
         u.sku_id IN (SELECT sku_id FROM sku_master) AS ks,
         u.outlet_id IN (SELECT outlet_id FROM outlet_master) AS ko
  FROM upload_rows u JOIN gate USING (upload_id)),
v AS (
  SELECT upload_id, row_no, file_error, filename, uploaded_at, units_sold,
         CASE WHEN file_error IS NOT NULL THEN [file_error] ELSE list_filter([
           CASE WHEN units_sold < 0 THEN 'NEGATIVE_UNITS' END,
           CASE WHEN units_sold IS NULL THEN 'NULL_UNITS' END,
           CASE WHEN NOT coalesce(ks, false) THEN 'UNKNOWN_SKU' END,
           CASE WHEN NOT coalesce(ko, false) THEN 'UNKNOWN_OUTLET' END,
           CASE WHEN dup THEN 'DUPLICATE_ROWS' END], lambda x: x IS NOT NULL) END AS reasons,
         file_error IS NULL AND coalesce(units_sold > 10000, false) AS high_units
  FROM r),
rep AS (
  SELECT upload_id, max(filename) AS filename, CAST(max(uploaded_at) AS TIMESTAMP) AS uploaded_at,
         CAST(CASE WHEN max(file_error) = 'PARSE_ERROR' THEN 0 ELSE count(*) END AS BIGINT) AS rows_received,
         CAST(CASE WHEN max(file_error) IS NOT NULL THEN 0 ELSE count(*) FILTER (WHERE len(reasons) = 0) END
              AS BIGINT) AS rows_accepted,
         CAST(CASE WHEN max(file_error) IS NOT NULL THEN 0 ELSE count(*) FILTER (WHERE len(reasons) > 0) END
              AS BIGINT) AS rows_rejected,
         max(file_error) AS file_error
  FROM v GROUP BY upload_id),
acc AS (
  SELECT CAST(strptime(trim(u.week_start_date), '%Y-%m-%d') AS DATE) AS week_start_date, u.sku_id, u.outlet_id,
         u.units_sold, u.returns, u.promotional_flag, u.upload_id, u.uploaded_at AS loaded_at
  FROM upload_rows u JOIN v ON v.upload_id = u.upload_id AND v.row_no = u.row_no WHERE len(v.reasons) = 0),
allrows AS (SELECT week_start_date, sku_id, outlet_id, units_sold, returns, promotional_flag, upload_id, loaded_at
            FROM sales_history UNION ALL SELECT * FROM acc)
SELECT week_start_date, sku_id, outlet_id, units_sold, returns, promotional_flag, upload_id,
       CAST(loaded_at AS TIMESTAMP) AS loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY week_start_date, sku_id, outlet_id
        ORDER BY loaded_at DESC, upload_id DESC, units_sold DESC NULLS LAST, returns DESC NULLS LAST,
                 promotional_flag DESC NULLS LAST) AS rn FROM allrows)
WHERE rn = 1
