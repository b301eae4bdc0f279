WITH documents AS (
    -- DuckDB also accepts NaN, Infinity and trailing commas, so look for those outside strings.
    SELECT DISTINCT
           event_id,
           user_id,
           event_time,
           CASE WHEN json_valid(props) AND regexp_matches(props, '^\s*\{') AND NOT regexp_matches(
                    regexp_replace(props, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
                THEN props ELSE '{}' END AS document
    FROM activity_log
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
named AS (
    SELECT event_id,
           user_id,
           event_time,
           arg_max(if(m.type = 'VARCHAR', m.value ->> '$', ''), m.id) AS campaign
    FROM documents, json_each(document) AS m
    WHERE m.key = 'campaign'
    GROUP BY event_id, user_id, event_time
),
touches AS (
    SELECT user_id, event_time AS touched_at, arg_max(campaign, event_id) AS campaign
    FROM named
    WHERE campaign <> ''
    GROUP BY user_id, event_time
),
purchases AS (
    SELECT DISTINCT event_id, user_id, event_time, amount
    FROM activity_log
    WHERE lower(trim(event_type, ' ')) = 'purchase' AND event_time IS NOT NULL
)
SELECT event_time::DATE AS event_day,
       CASE WHEN event_time <= touched_at + INTERVAL 7 DAY THEN campaign END AS campaign,
       count(*) AS purchase_count,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue
FROM purchases AS p
ASOF LEFT JOIN touches AS t ON p.user_id = t.user_id AND p.event_time >= t.touched_at
GROUP BY 1, 2
