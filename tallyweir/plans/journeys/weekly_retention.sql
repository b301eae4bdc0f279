WITH active AS (
    SELECT DISTINCT user_id, date_trunc('week', event_time)::DATE AS active_week
    FROM activity_log
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
cohorts AS (
    SELECT user_id, min(active_week) AS cohort_week FROM active GROUP BY user_id
),
sizes AS (
    SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week
)
SELECT cohort_week,
       ((active_week - cohort_week) // 7)::INTEGER AS weeks_after,
       count(*) AS active_users,
       cohort_users
FROM active
JOIN cohorts USING (user_id)
JOIN sizes USING (cohort_week)
GROUP BY cohort_week, weeks_after, cohort_users
