WITH views AS (
    SELECT DISTINCT
           event_id,
           user_id,
           event_time,
           concat('/', array_to_string(list_transform(
               regexp_extract_all(lower(regexp_extract(page_path, '^[^?#]*')), '[^/]+'),
               lambda s: if(regexp_full_match(s, '[0-9]+'), ':id', s)
           ), '/')) AS route
    FROM activity_log
    WHERE lower(trim(event_type, ' ')) = 'view'
      AND user_id IS NOT NULL AND event_time IS NOT NULL AND page_path IS NOT NULL
),
moves AS (
    SELECT CASE WHEN event_time <= lag(event_time) OVER history + INTERVAL 30 MINUTE
                THEN lag(route) OVER history END AS from_route,
           route AS to_route
    FROM views
    WINDOW history AS (PARTITION BY user_id ORDER BY event_time, event_id)
)
SELECT from_route, to_route, count(*) AS view_count FROM moves GROUP BY from_route, to_route
