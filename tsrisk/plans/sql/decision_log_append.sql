-- uses: scored_hours
WITH written AS (
    FROM scored_hours QUALIFY line IS DISTINCT FROM lag(line) OVER (PARTITION BY location ORDER BY ts, row_id)
)
SELECT location, row_number() OVER (PARTITION BY location ORDER BY ts, row_id) AS line_no, line FROM written
