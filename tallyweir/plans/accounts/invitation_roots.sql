WITH RECURSIVE traced AS (
    SELECT user_id, user_id AS root_user_id, 0 AS hops
    FROM user_profiles
    WHERE invited_by IS NULL OR invited_by NOT IN (SELECT user_id FROM user_profiles)
    UNION ALL
    SELECT invited.user_id, root_user_id, hops + 1
    FROM traced
    JOIN user_profiles AS invited ON invited.invited_by = traced.user_id
)
SELECT user_id, root_user_id, hops FROM user_profiles LEFT JOIN traced USING (user_id)
