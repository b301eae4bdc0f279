WITH placed AS (
    SELECT *,
           time_bucket(INTERVAL 15 MINUTE, event_time)
               - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM (SELECT DISTINCT * FROM activity_log)
    WHERE event_time IS NOT NULL
)
SELECT window_start,
       count(*) AS event_count,
       count(*) FILTER (lower(trim(event_type, ' ')) = 'error') AS error_count,
       count(DISTINCT user_id) AS user_count
FROM placed
GROUP BY window_start
