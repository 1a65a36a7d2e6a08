-- uses: build_combined_from_readings
WITH early_temperature AS (
    FROM temp_readings WHERE received_at < TIMESTAMP '2025-09-01'
    QUALIFY row_number() OVER (PARTITION BY location, ts ORDER BY reading_id) = 1 AND isfinite(temp_f)
), early_demand AS (
    FROM demand_readings WHERE received_at < TIMESTAMP '2025-09-01'
    QUALIFY row_number() OVER (PARTITION BY region, ts ORDER BY reading_id) = 1
        AND isfinite(demand_mw) AND demand_mw > 0
), later_temperature AS (
    FROM clean_temperature ANTI JOIN early_temperature USING (reading_id)
), later_demand AS (
    FROM clean_demand ANTI JOIN early_demand USING (reading_id)
)
SELECT location, ts, region, temp_f, demand_mw,
       CASE
           WHEN NOT EXISTS (FROM early_temperature r WHERE r.location = c.location AND date_trunc('hour', r.ts) = c.ts)
             OR NOT EXISTS (FROM early_demand r WHERE r.region = c.region AND date_trunc('hour', r.ts) = c.ts)
           THEN 'inserted'
           WHEN EXISTS (FROM later_temperature r WHERE r.location = c.location AND date_trunc('hour', r.ts) = c.ts)
             OR EXISTS (FROM later_demand r WHERE r.region = c.region AND date_trunc('hour', r.ts) = c.ts)
           THEN 'updated'
           ELSE 'kept'
       END AS action
FROM build_combined_from_readings c
