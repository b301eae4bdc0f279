WITH deliveries AS (
    SELECT *,
           coalesce(lower(trim(event_type, ' ')), '') AS kind,
           user_id IN (SELECT user_id FROM user_profiles UNION SELECT user_id FROM profile_updates)
               AS is_known
    FROM activity_log
)
SELECT received_at::DATE AS received_day,
       count(*) AS row_count,
       count(DISTINCT event_id) AS event_count,
       count(DISTINCT event_id) FILTER (event_time IS NULL) AS no_time,
       count(DISTINCT event_id) FILTER (event_time > received_at) AS clock_ahead,
       count(DISTINCT event_id) FILTER (received_at > event_time + INTERVAL 24 HOUR) AS late,
       count(DISTINCT event_id) FILTER (user_id IS NULL) AS no_user,
       count(DISTINCT event_id) FILTER (user_id IS NOT NULL AND NOT is_known) AS unknown_user,
       count(DISTINCT event_id) FILTER (kind NOT IN ('view', 'click', 'purchase', 'signup', 'error'))
           AS unknown_type,
       count(DISTINCT event_id) FILTER (kind = 'purchase' AND amount IS NULL) AS unpriced,
       count(DISTINCT event_id) FILTER (latency_ms < 0) AS bad_latency
FROM deliveries
GROUP BY received_day
