-- uses: stream_clean_readings
WITH on_time_demand AS (
    FROM demand_readings
    WHERE received_at <= ts + INTERVAL 2 HOUR
    QUALIFY row_number() OVER (PARTITION BY region, ts ORDER BY reading_id) = 1
        AND isfinite(demand_mw) AND demand_mw > 0
), temperature AS (
    SELECT location, date_trunc('hour', ts) AS ts, avg(temp_f) AS temp_f, count(*) AS temp_count
    FROM stream_clean_readings GROUP BY 1, 2
), demand AS (
    SELECT region, date_trunc('hour', ts) AS ts, avg(demand_mw) AS demand_mw, count(*) AS demand_count
    FROM on_time_demand GROUP BY 1, 2
)
SELECT location, ts, region, temp_f, temp_count, demand_mw, demand_count
FROM temperature JOIN sites USING (location) JOIN demand USING (region, ts)
