WITH measured AS (
    SELECT *,
           row_number() OVER history AS number,
           -- A value 500 events back weighs less than 1e-48.
           list_reverse(list(latency_ms) OVER (history ROWS 499 PRECEDING)) AS newest_first
    FROM (SELECT DISTINCT event_id, user_id, event_time, latency_ms FROM activity_log)
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND latency_ms >= 0
    WINDOW history AS (PARTITION BY user_id ORDER BY event_time, event_id)
)
SELECT event_id,
       user_id,
       latency_ms,
       list_sum(list_transform(
           newest_first, lambda x, i: pow(0.8, i - 1) * x * if(i = number, 1, 0.2)
       )) AS smoothed_ms
FROM measured
