WITH documents AS (
    -- DuckDB also accepts NaN, Infinity and trailing commas, so look for those outside strings.
    SELECT DISTINCT
           event_id,
           CASE WHEN json_valid(props) AND regexp_matches(props, '^\s*\{') AND NOT regexp_matches(
                    regexp_replace(props, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
                THEN props ELSE '{}' END AS document
    FROM activity_log
),
lists AS (
    SELECT event_id, arg_max(if(m.type = 'ARRAY', m.value, '[]'), m.id) AS tags
    FROM documents, json_each(document) AS m
    WHERE m.key = 'tags'
    GROUP BY event_id
)
SELECT event_id, element.key::INTEGER AS tag_index, element.value ->> '$' AS tag
FROM lists, json_each(tags) AS element
WHERE element.type = 'VARCHAR'
