WITH timeline AS (
    SELECT user_id, updated_at AS since, plan_id
    FROM user_profiles
    UNION ALL
    SELECT u.user_id, changed_at, if(change_kind = 'upsert', u.plan_id, NULL)
    FROM profile_updates AS u
    LEFT JOIN user_profiles AS p ON u.user_id = p.user_id
    WHERE change_kind IN ('upsert', 'delete') AND (p.user_id IS NULL OR changed_at > updated_at)
    QUALIFY row_number() OVER (PARTITION BY u.user_id, changed_at ORDER BY update_id DESC) = 1
),
purchases AS (
    SELECT DISTINCT event_id, user_id, event_time, amount
    FROM activity_log
    WHERE lower(trim(event_type, ' ')) = 'purchase' AND event_time IS NOT NULL
)
SELECT event_time::DATE AS event_day,
       t.plan_id,
       plan_name,
       count(*) AS purchase_count,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue
FROM purchases AS e
ASOF LEFT JOIN timeline AS t ON e.user_id = t.user_id AND e.event_time >= t.since
LEFT JOIN service_plans AS s ON t.plan_id = s.plan_id
GROUP BY event_day, t.plan_id, plan_name
