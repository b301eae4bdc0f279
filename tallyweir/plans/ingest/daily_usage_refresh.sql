SELECT user_id,
       event_time::DATE AS event_day,
       count(*) AS event_count,
       coalesce(sum(amount) FILTER (lower(trim(event_type, ' ')) = 'purchase'), 0)::DECIMAL(22, 2)
           AS revenue,
       max(received_at) AS last_received_at
FROM (SELECT DISTINCT * FROM activity_log)
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY user_id, event_day
