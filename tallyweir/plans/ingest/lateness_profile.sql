WITH arrivals AS (
    SELECT event_time,
           max(event_time) OVER (
               ORDER BY received_at
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
           ) AS newest
    FROM (SELECT DISTINCT event_id, received_at, event_time FROM activity_log)
    WHERE event_time <= received_at
)
SELECT allowed_seconds,
       (SELECT count(*) FROM arrivals) AS event_count,
       (SELECT count(*) FROM arrivals WHERE newest > event_time + to_seconds(allowed_seconds))
           AS missed_count
FROM (VALUES (60), (600), (3600), (86400), (259200)) AS limits (allowed_seconds)
