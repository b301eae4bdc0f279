WITH typed AS (
    SELECT user_id, event_time, lower(trim(event_type, ' ')) AS kind
    FROM activity_log
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
entered AS (
    SELECT *, min(event_time) FILTER (kind = 'view') OVER (PARTITION BY user_id) AS entry FROM typed
),
clicked AS (
    SELECT *,
           min(event_time) FILTER (kind = 'click' AND event_time > entry)
               OVER (PARTITION BY user_id) AS click
    FROM entered
    WHERE event_time <= entry + INTERVAL 168 HOUR
)
SELECT entry::DATE AS entry_day,
       count(DISTINCT user_id) AS viewers,
       count(DISTINCT user_id) FILTER (click IS NOT NULL) AS clickers,
       count(DISTINCT user_id) FILTER (kind = 'purchase' AND event_time > click) AS buyers
FROM clicked
GROUP BY entry_day
