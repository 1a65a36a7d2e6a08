-- uses: hourly_temperature, hourly_demand
WITH site_hour_sides AS (
    SELECT location, ts, t.readings IS NOT NULL AS has_temp, d.readings IS NOT NULL AS has_demand
    FROM hourly_temperature t FULL JOIN (FROM sites JOIN hourly_demand USING (region)) d USING (location, ts)
)
SELECT location, region, count(*) FILTER (has_temp AND has_demand) AS matched_hours,
       count(*) FILTER (NOT has_demand) AS temp_only_hours, count(*) FILTER (NOT has_temp) AS demand_only_hours,
       min(ts) FILTER (has_temp AND has_demand) AS first_matched,
       max(ts) FILTER (has_temp AND has_demand) AS last_matched, matched_hours = 0 AS no_overlap
FROM sites LEFT JOIN site_hour_sides USING (location)
GROUP BY location, region
