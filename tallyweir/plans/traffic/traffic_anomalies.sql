WITH counts AS (
    SELECT lower(trim(event_type, ' ')) AS kind,
           date_trunc('hour', received_at) AS hour_start,
           count(DISTINCT event_id) AS events
    FROM activity_log GROUP BY ALL
),
clock AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM counts
),
hours AS (
    SELECT k.kind, clock.hour_start, coalesce(events, 0) AS event_count
    FROM (SELECT DISTINCT kind FROM counts) AS k CROSS JOIN clock
    LEFT JOIN counts AS c ON c.kind IS NOT DISTINCT FROM k.kind AND c.hour_start = clock.hour_start
),
histories AS (
    SELECT *,
           if(count(*) OVER earlier = 14, list(event_count) OVER earlier, NULL) AS history
    FROM hours
    WINDOW earlier AS (
        PARTITION BY kind, hour(hour_start) ORDER BY hour_start
        ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING
    )
),
usual AS (SELECT *, list_median(history)::DOUBLE AS usual_count FROM histories)
SELECT kind AS event_type,
       hour_start,
       event_count,
       usual_count,
       list_median(list_transform(history, lambda n: abs(n - usual_count)))::DOUBLE AS spread,
       CASE WHEN event_count > usual_count + 5 * greatest(spread, 1) THEN 'spike'
            WHEN event_count < usual_count - 5 * greatest(spread, 1) THEN 'drop'
            WHEN usual_count IS NOT NULL THEN 'normal' END AS verdict
FROM usual
