WITH typed AS (
    SELECT DISTINCT event_id, user_id, event_time, amount, lower(trim(event_type, ' ')) AS kind
    FROM activity_log
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT user_id,
       count(*) AS event_count,
       min(event_time) AS first_seen,
       max(event_time) AS last_seen,
       last(kind ORDER BY event_time, event_id) AS last_type,
       coalesce(sum(amount) FILTER (kind = 'purchase'), 0)::DECIMAL(22, 2) AS revenue
FROM typed
GROUP BY user_id
