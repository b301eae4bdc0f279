WITH winners AS (
    SELECT u.*
    FROM profile_updates AS u
    LEFT JOIN user_profiles AS p ON u.user_id = p.user_id
    WHERE change_kind IN ('upsert', 'delete') AND (p.user_id IS NULL OR changed_at > updated_at)
    QUALIFY row_number() OVER (PARTITION BY u.user_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT user_id, display_name, plan_id, market, invited_by, updated_at
FROM user_profiles
WHERE user_id NOT IN (SELECT user_id FROM winners)
UNION ALL
SELECT user_id, display_name, plan_id, market, invited_by, changed_at
FROM winners
WHERE change_kind = 'upsert'
