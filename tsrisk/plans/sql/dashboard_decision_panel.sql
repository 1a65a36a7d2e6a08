-- uses: recent_log_lines, recent_decisions
WITH logged AS (
    SELECT location, recency, line, false AS computed FROM recent_log_lines WHERE log_name = 'decisions'
), shown AS (
    FROM logged UNION ALL SELECT location, recency, line, true FROM recent_decisions ANTI JOIN logged USING (location)
)
SELECT location, recency, line, contains(line, 'ALERT') AND NOT contains(line[1:30], 'ok') AS is_alert, computed
FROM shown
WHERE recency <= 50
