WITH lines AS (
  SELECT * FROM po_lines
  QUALIFY row_number() OVER (PARTITION BY store_id, po_number, sku_id ORDER BY updated_at DESC,
    CASE po_status WHEN 'received' THEN 3 WHEN 'approved' THEN 2 ELSE 1 END DESC) = 1),
requests AS (
  SELECT DISTINCT store_id, po_number, event_at,
         CASE action WHEN 'approve' THEN 'approved' ELSE 'received' END AS new_status
  FROM po_events WHERE action IN ('approve', 'receive'))
SELECT l.* EXCLUDE (po_status, updated_at), r.new_status AS po_status, r.event_at AS updated_at
FROM lines l JOIN requests r USING (store_id, po_number)
WHERE NOT EXISTS (
  SELECT 1 FROM po_lines p
  WHERE p.store_id = l.store_id AND p.po_number = l.po_number AND p.sku_id = l.sku_id
    AND p.po_status = r.new_status AND p.updated_at = r.event_at)
