-- uses: clean_temperature
SELECT location, date_trunc('hour', c.ts) AS ts, count(*) AS readings, avg(temp_f) AS temp_f, avg(temp_c) AS temp_c,
       arg_min(source, c.ts) AS source
FROM clean_temperature c
GROUP BY 1, 2
