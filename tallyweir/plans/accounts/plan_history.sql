WITH timeline AS (
    SELECT user_id, updated_at AS valid_from, plan_id, false AS deleted
    FROM user_profiles
    UNION ALL
    SELECT u.user_id, changed_at, u.plan_id, change_kind = 'delete'
    FROM profile_updates AS u
    LEFT JOIN user_profiles AS p ON u.user_id = p.user_id
    WHERE change_kind IN ('upsert', 'delete') AND (p.user_id IS NULL OR changed_at > updated_at)
    QUALIFY row_number() OVER (PARTITION BY u.user_id, changed_at ORDER BY update_id DESC) = 1
),
turns AS (
    SELECT *
    FROM timeline
    WINDOW history AS (PARTITION BY user_id ORDER BY valid_from)
    QUALIFY deleted
         OR lag(deleted, 1, true) OVER history
         OR plan_id IS DISTINCT FROM lag(plan_id) OVER history
),
periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to FROM turns
)
SELECT user_id, valid_from, valid_to, plan_id FROM periods WHERE NOT deleted
