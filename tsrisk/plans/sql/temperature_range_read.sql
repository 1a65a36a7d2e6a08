-- uses: clean_temperature
SELECT location, ts, temp_f, temp_c
FROM clean_temperature
WHERE ts BETWEEN TIMESTAMP '2025-08-20' AND TIMESTAMP '2025-08-26 23:59:59'
