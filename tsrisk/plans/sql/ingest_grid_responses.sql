-- uses: grid_entries
SELECT region, hour_start + to_hours((ending = 24)::INT) AS ts, region_source, demand_mw
FROM grid_entries
WHERE hour_start IS NOT NULL AND isfinite(demand_mw)
QUALIFY row_number() OVER (PARTITION BY region, ts ORDER BY response_id, place) = 1 AND demand_mw > 0
