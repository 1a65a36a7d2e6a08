WITH written AS (
    FROM log_lines
    WHERE log_name = 'decisions'
    QUALIFY line IS DISTINCT FROM lag(line) OVER (PARTITION BY location ORDER BY line_id)
)
SELECT line_id, location, row_number() OVER (PARTITION BY location ORDER BY line_id) AS line_no, line FROM written
