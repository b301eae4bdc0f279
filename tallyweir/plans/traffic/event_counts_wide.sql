WITH typed AS (
    SELECT DISTINCT event_id, user_id, coalesce(lower(trim(event_type, ' ')), '') AS kind
    FROM activity_log
    WHERE user_id IS NOT NULL
)
SELECT user_id,
       count(*) FILTER (kind = 'view') AS view_count,
       count(*) FILTER (kind = 'click') AS click_count,
       count(*) FILTER (kind = 'purchase') AS purchase_count,
       count(*) FILTER (kind = 'signup') AS signup_count,
       count(*) FILTER (kind = 'error') AS error_count,
       count(*) FILTER (kind NOT IN ('view', 'click', 'purchase', 'signup', 'error')) AS other_count
FROM typed
GROUP BY user_id
