WITH timely AS (
    SELECT DISTINCT event_id, device_id, event_time, page_path, lower(trim(event_type, ' ')) AS kind
    FROM activity_log
    WHERE event_time BETWEEN received_at - INTERVAL 24 HOUR AND received_at + INTERVAL 24 HOUR
)
SELECT p.event_id AS purchase_event_id,
       v.event_id AS view_event_id,
       p.device_id,
       v.page_path AS view_path
FROM timely AS p
JOIN timely AS v
  ON p.device_id = v.device_id
 AND v.event_time BETWEEN p.event_time - INTERVAL 30 MINUTE AND p.event_time
WHERE p.kind = 'purchase' AND v.kind = 'view'
