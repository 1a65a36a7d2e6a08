-- uses: clean_temperature
SELECT location, ts, row_number() OVER along AS position, temp_f,
       avg(temp_f) OVER (along ROWS 2 PRECEDING) AS rolling_3,
       if(row_number() OVER along >= 6, avg(temp_f) OVER (along ROWS 23 PRECEDING), NULL) AS rolling_24,
       temp_f - lag(temp_f, 6) OVER along AS delta_6, temp_f - lag(temp_f, 24) OVER along AS delta_24
FROM clean_temperature
WINDOW along AS (PARTITION BY location ORDER BY ts)
