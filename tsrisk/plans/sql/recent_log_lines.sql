-- uses: recent_hours, log_distinct_lines
WITH starts AS (SELECT location, strftime(min(ts), '%Y-%m-%d') AS first_day FROM recent_hours GROUP BY location)
SELECT location, log_name, line,
       (row_number() OVER (PARTITION BY location, log_name ORDER BY first_line_id DESC))::INT AS recency
FROM log_distinct_lines LEFT JOIN starts USING (location)
WHERE first_day IS NULL OR (line[1] = '[' AND line[2:11] >= first_day)
