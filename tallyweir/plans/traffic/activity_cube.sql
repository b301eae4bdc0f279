WITH described AS (
    SELECT DISTINCT event_id, user_id, market, tier, lower(trim(event_type, ' ')) AS event_type
    FROM activity_log
    LEFT JOIN user_profiles USING (user_id)
    LEFT JOIN service_plans USING (plan_id)
)
SELECT grouping(market, tier, event_type)::INTEGER AS rolled_up,
       market,
       tier,
       event_type,
       count(*) AS event_count,
       count(DISTINCT user_id) AS user_count
FROM described
GROUP BY CUBE (market, tier, event_type)
HAVING count(*) > 0
