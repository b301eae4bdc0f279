WITH documents AS (
    -- DuckDB also accepts NaN, Infinity and trailing commas, so look for those outside strings.
    SELECT *,
           CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{') AND NOT regexp_matches(
                    regexp_replace(raw_line, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
                THEN raw_line END AS document
    FROM intake_lines
),
members AS (
    SELECT line_id,
           m.key,
           m.type <> 'NULL' AS filled,
           if(m.type IN ('BIGINT', 'UBIGINT'), try_cast(m.value::VARCHAR AS BIGINT), NULL) AS number,
           if(m.type = 'VARCHAR', m.value ->> '$', NULL) AS text
    FROM documents, json_each(document) AS m
    QUALIFY row_number() OVER (PARTITION BY line_id, m.key ORDER BY m.id DESC) = 1
),
fields AS (
    SELECT line_id,
           any_value(number) FILTER (key = 'event_id') AS event_id,
           any_value(try_strptime(text, '%Y-%m-%dT%H:%M:%SZ')) FILTER (
               key = 'event_time'
               AND regexp_full_match(text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
               AND text NOT LIKE '0000%'
           ) AS event_time,
           bool_or(filled AND (
               key IN ('user_id', 'amount_cents') AND number IS NULL
               OR key = 'event_type' AND text IS NULL
           )) AS mistyped
    FROM members
    GROUP BY line_id
),
checked AS (
    SELECT file_name,
           event_id,
           CASE WHEN document IS NULL THEN 'malformed'
                WHEN event_id IS NULL THEN 'bad_id'
                WHEN event_time IS NULL THEN 'bad_time'
                WHEN mistyped THEN 'bad_field' END AS reason
    FROM documents
    LEFT JOIN fields USING (line_id)
)
SELECT file_name,
       count(*) AS line_count,
       count(DISTINCT event_id) FILTER (reason IS NULL) AS event_count,
       count(*) FILTER (reason = 'malformed') AS malformed,
       count(*) FILTER (reason = 'bad_id') AS bad_id,
       count(*) FILTER (reason = 'bad_time') AS bad_time,
       count(*) FILTER (reason = 'bad_field') AS bad_field
FROM checked
GROUP BY file_name
