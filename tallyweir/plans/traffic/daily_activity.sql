SELECT event_time::DATE AS event_day,
       lower(trim(event_type, ' ')) AS event_type,
       count(*) AS event_count,
       count(DISTINCT user_id) AS user_count,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS amount_sum,
       avg(latency_ms) FILTER (latency_ms >= 0) AS avg_latency_ms
FROM (SELECT DISTINCT * FROM activity_log)
WHERE event_time IS NOT NULL
GROUP BY 1, 2
