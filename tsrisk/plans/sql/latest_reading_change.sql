-- uses: clean_temperature
SELECT location, ts, temp_f, lag(ts) OVER along AS previous_ts, temp_f - lag(temp_f) OVER along AS temp_change
FROM clean_temperature
WINDOW along AS (PARTITION BY location ORDER BY ts)
QUALIFY lead(ts) OVER along IS NULL
