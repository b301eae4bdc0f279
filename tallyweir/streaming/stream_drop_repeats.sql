SELECT line_id, received_at, raw_line
FROM intake_lines
WINDOW same_text AS (PARTITION BY raw_line ORDER BY received_at, line_id)
QUALIFY coalesce(received_at > lag(received_at) OVER same_text + INTERVAL 1 HOUR, true)
