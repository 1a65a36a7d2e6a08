-- uses: usable_hours
WITH steps AS (
    SELECT location, start, lag(start) OVER (PARTITION BY location ORDER BY start) AS previous
    FROM (SELECT DISTINCT location, date_trunc('hour', ts) AS start FROM usable_hours)
)
SELECT location, previous + INTERVAL 1 HOUR AS gap_start, start - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', previous, start) - 1 AS missing_hours
FROM steps
WHERE missing_hours > 0
