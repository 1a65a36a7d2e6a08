SELECT location, ts, reading_id, temp_f, if(isfinite(temp_c), temp_c, NULL) AS temp_c, source
FROM temp_readings
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location, ts ORDER BY reading_id) = 1 AND isfinite(temp_f)
