WITH views AS (
    SELECT user_id,
           event_time,
           max(event_id) AS event_id,
           arg_max_null(page_path, event_id) AS page_path
    FROM activity_log
    WHERE lower(trim(event_type, ' ')) = 'view' AND user_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY user_id, event_time
)
SELECT e.event_id,
       e.user_id,
       e.event_time,
       v.event_id AS view_event_id,
       v.event_time AS view_time,
       v.page_path AS view_path
FROM (SELECT DISTINCT event_id, user_id, event_time FROM activity_log) AS e
ASOF LEFT JOIN views AS v ON e.user_id = v.user_id AND e.event_time > v.event_time
