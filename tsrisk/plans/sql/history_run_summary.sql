SELECT if(grouping(h.location) = 1, 'all', 'site') AS scope, coalesce(h.location, '') AS location,
       count(*) AS row_count,
       count(*) FILTER ((isfinite(temp_f) AND isfinite(demand_mw)) IS NOT TRUE) AS incomplete_rows,
       min(ts) AS first_ts, max(ts) AS last_ts,
       min(temp_f) FILTER (isfinite(temp_f)) AS temp_min, max(temp_f) FILTER (isfinite(temp_f)) AS temp_max,
       min(demand_mw) FILTER (isfinite(demand_mw)) AS demand_min,
       max(demand_mw) FILTER (isfinite(demand_mw)) AS demand_max
FROM site_hours h
GROUP BY ROLLUP (h.location)
