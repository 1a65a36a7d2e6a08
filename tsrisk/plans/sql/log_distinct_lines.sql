SELECT location, log_name, row_number() OVER (PARTITION BY location, log_name ORDER BY min(line_id)) AS position,
       line, min(line_id) AS first_line_id, count(*) AS copies
FROM log_lines
WHERE NOT regexp_full_match(line, '[\pZ\t-\r\x{85}]*')
GROUP BY location, log_name, line
