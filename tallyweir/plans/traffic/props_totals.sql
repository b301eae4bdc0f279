WITH documents AS (
    -- DuckDB also accepts NaN, Infinity and trailing commas, so look for those outside strings.
    SELECT DISTINCT
           event_id,
           CASE WHEN json_valid(props) AND regexp_matches(props, '^\s*\{') AND NOT regexp_matches(
                    regexp_replace(props, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
                THEN props ELSE '{}' END AS document
    FROM activity_log
),
members AS (
    SELECT event_id, m.key, arg_max(m.value, m.id) AS value, arg_max(m.type, m.id) AS type
    FROM documents, json_each(document) AS m
    GROUP BY event_id, m.key
),
fields AS (
    SELECT event_id,
           any_value(value ->> '$') FILTER (key = 'campaign' AND type = 'VARCHAR') AS campaign,
           any_value(try_cast(value::VARCHAR AS BIGINT))
               FILTER (key = 'k' AND type IN ('BIGINT', 'UBIGINT')) AS k,
           any_value(value) FILTER (key = 'client' AND type = 'OBJECT') AS client
    FROM members
    GROUP BY event_id
),
systems AS (
    SELECT event_id, arg_max_null(if(m.type = 'VARCHAR', m.value ->> '$', NULL), m.id) AS client_os
    FROM fields, json_each(client) AS m
    WHERE m.key = 'os'
    GROUP BY event_id
)
SELECT campaign,
       client_os,
       count(*) AS event_count,
       count(k) AS k_count,
       coalesce(sum(k), 0)::DECIMAL(38, 0) AS k_sum
FROM documents
LEFT JOIN fields USING (event_id)
LEFT JOIN systems USING (event_id)
GROUP BY campaign, client_os
