WITH paths AS (
    SELECT DISTINCT
           event_id,
           page_path,
           regexp_extract_all(lower(regexp_extract(page_path, '^[^?#]*')), '[^/]+') AS segments
    FROM activity_log
    WHERE page_path IS NOT NULL
)
SELECT concat('/', array_to_string(
           list_transform(segments, lambda s: if(regexp_full_match(s, '[0-9]+'), ':id', s)), '/'
       )) AS route,
       count(*) AS event_count,
       count(DISTINCT page_path) AS path_count
FROM paths
GROUP BY route
