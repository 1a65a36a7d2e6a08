-- uses: grid_entries
WITH classed AS (
    SELECT region, CASE WHEN hour_start IS NULL THEN 'time' WHEN isfinite(demand_mw) IS NOT TRUE THEN 'value'
                        WHEN region_source = 'TOTAL_fallback' THEN 'total' ELSE 'zone' END AS class
    FROM grid_entries
), answered AS (
    SELECT region, count(*) AS responses, count(*) FILTER (NOT readable) AS unreadable FROM grid_answers GROUP BY ALL
)
SELECT region, responses, unreadable, count(class) AS entries,
       count(*) FILTER (class = 'time') AS bad_time, count(*) FILTER (class = 'value') AS no_value,
       count(*) FILTER (class = 'total') AS total_fallback, count(*) FILTER (class = 'zone') AS zone_value,
       total_fallback > 0 AS warn
FROM answered LEFT JOIN classed USING (region)
GROUP BY region, responses, unreadable
