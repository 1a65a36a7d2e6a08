-- uses: grid_entries
-- America/Chicago is five hours behind UTC from March's second Sunday to November's first, and otherwise six.
WITH changes AS (
    SELECT *, date_trunc('week', make_date(year(hour_start), 3, 8)) + INTERVAL '6 days 2 hours' AS spring,
              date_trunc('week', make_date(year(hour_start), 11, 1)) + INTERVAL '6 days 2 hours' AS autumn
    FROM grid_entries
    WHERE isfinite(demand_mw)
)
SELECT region, hour_start + to_hours(if(hour_start > spring AND hour_start < autumn, 5, 6)) AS ts,
       hour_start AS local_ts, region_source, demand_mw
FROM changes
WHERE hour_start <> spring
QUALIFY row_number() OVER (PARTITION BY region, ts ORDER BY response_id, place) = 1 AND demand_mw > 0
