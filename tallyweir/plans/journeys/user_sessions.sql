WITH flagged AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER history + INTERVAL 30 MINUTE, true) AS opens
    FROM (SELECT DISTINCT * FROM activity_log)
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW history AS (PARTITION BY user_id ORDER BY event_time, event_id)
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS number
    FROM flagged
)
SELECT user_id,
       min(event_time) AS session_start,
       max(event_time) AS session_end,
       count(*) AS event_count,
       any_value(page_path) FILTER (opens) AS entry_path,
       coalesce(sum(amount) FILTER (lower(trim(event_type, ' ')) = 'purchase'), 0)::DECIMAL(22, 2)
           AS revenue
FROM numbered
GROUP BY user_id, number
