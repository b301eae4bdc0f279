WITH typed AS (
    SELECT DISTINCT event_id, user_id, lower(trim(event_type, ' ')) AS kind
    FROM activity_log
    WHERE user_id IS NOT NULL
),
categorized AS (
    SELECT event_id,
           user_id,
           if(kind IN ('view', 'click', 'purchase', 'signup', 'error'), kind, 'other') AS category
    FROM typed
),
cells AS (
    SELECT user_id, unnest(['view', 'click', 'purchase', 'signup', 'error', 'other']) AS category
    FROM (SELECT DISTINCT user_id FROM typed)
)
SELECT user_id, category, count(event_id) AS event_count
FROM cells
LEFT JOIN categorized USING (user_id, category)
GROUP BY user_id, category
