SELECT location, ts, reading_id, temp_f
FROM temp_readings
WHERE received_at <= ts + INTERVAL 2 HOUR
QUALIFY row_number() OVER (PARTITION BY location, ts ORDER BY reading_id) = 1 AND isfinite(temp_f)
