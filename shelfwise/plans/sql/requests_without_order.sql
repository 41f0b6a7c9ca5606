-- Approve and receive requests that name no existing order.
SELECT event_id, store_id, po_number, action, CAST(event_at AS TIMESTAMP) AS event_at, user_name
FROM po_events e
WHERE action IN ('approve', 'receive')
  AND NOT EXISTS (SELECT 1 FROM po_lines l WHERE l.store_id = e.store_id AND l.po_number = e.po_number)
