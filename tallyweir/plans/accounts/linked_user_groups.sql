WITH RECURSIVE logins AS (
    SELECT DISTINCT user_id, device_id FROM activity_log WHERE user_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.user_id, b.user_id AS partner
    FROM logins AS a
    JOIN logins AS b ON a.device_id = b.device_id
),
reached AS (
    SELECT user_id, user_id AS origin FROM logins
    UNION
    SELECT partner, origin FROM reached JOIN links USING (user_id) WHERE origin < partner
),
members AS (
    SELECT user_id, min(origin) AS group_id FROM reached GROUP BY user_id
)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM members
