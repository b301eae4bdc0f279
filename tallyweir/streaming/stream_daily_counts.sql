SELECT event_time::DATE AS event_day,
       lower(trim(event_type, ' ')) AS event_type,
       count(*) AS event_count,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS amount_sum
FROM (SELECT DISTINCT * FROM activity_log)
WHERE event_time BETWEEN received_at - INTERVAL 24 HOUR AND received_at + INTERVAL 24 HOUR
GROUP BY 1, 2
