-- uses: recent_log_lines, recent_decisions
WITH logged AS (
    SELECT location, recency, line, false AS computed FROM recent_log_lines WHERE log_name = 'alerts'
), shown AS (
    FROM logged
    UNION ALL
    SELECT location, (row_number() OVER (PARTITION BY location ORDER BY recency))::INT, line, true
    FROM recent_decisions ANTI JOIN logged USING (location)
    WHERE is_alert
)
SELECT * FROM shown WHERE recency <= 20
