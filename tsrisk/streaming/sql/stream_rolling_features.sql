WITH accepted AS (
    FROM temp_readings
    WHERE ts IS NOT NULL AND isfinite(temp_f)
    WINDOW earlier AS (PARTITION BY location ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY (ts <= max(ts) OVER earlier) IS NOT TRUE
)
SELECT location, ts, temp_f, avg(temp_f) OVER (along ROWS 2 PRECEDING) AS rolling_3,
       if(row_number() OVER along >= 6, avg(temp_f) OVER (along ROWS 23 PRECEDING), temp_f) AS rolling_24,
       coalesce(temp_f - lag(temp_f, 6) OVER along, 0) AS delta_6,
       coalesce(temp_f - lag(temp_f, 24) OVER along, 0) AS delta_24
FROM accepted
WINDOW along AS (PARTITION BY location ORDER BY ts)
