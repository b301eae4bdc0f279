WITH last_changes AS (
    SELECT * FROM profile_updates
    WHERE change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) = 1
),
deleted AS (
    SELECT user_id FROM last_changes LEFT JOIN user_profiles USING (user_id)
    WHERE change_kind = 'delete' AND (updated_at IS NULL OR changed_at > updated_at)
),
private_devices AS (
    SELECT device_id FROM activity_log
    WHERE device_id IS NOT NULL AND user_id IS NOT NULL
    GROUP BY device_id HAVING bool_and(user_id IN (FROM deleted))
)
SELECT DISTINCT event_id, received_at, event_time, user_id, device_id, event_type, amount
FROM activity_log
WHERE if(user_id IS NULL, device_id IN (FROM private_devices), user_id IN (FROM deleted))
      IS NOT TRUE
