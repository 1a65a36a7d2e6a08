SELECT region, ts, reading_id, demand_mw, region_source, source
FROM demand_readings
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY region, ts ORDER BY reading_id) = 1 AND isfinite(demand_mw) AND demand_mw > 0
