SELECT *
FROM site_hours
WHERE isfinite(temp_f) AND isfinite(demand_mw)
QUALIFY row_number() OVER (PARTITION BY location, ts ORDER BY row_id) = 1
