WITH logins AS (
    SELECT device_id, event_time AS last_seen, arg_max(user_id, event_id) AS likely_user_id
    FROM activity_log
    WHERE user_id IS NOT NULL AND device_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY device_id, event_time
)
SELECT event_id, e.device_id, event_time, likely_user_id, last_seen
FROM (SELECT DISTINCT event_id, device_id, event_time FROM activity_log WHERE user_id IS NULL) AS e
ASOF LEFT JOIN logins AS l ON e.device_id = l.device_id AND e.event_time >= l.last_seen
