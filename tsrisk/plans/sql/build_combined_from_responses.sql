-- uses: fetch_temperature_by_mode, fetch_demand_with_fallback
WITH hourly AS (
    SELECT location, date_trunc('hour', ts) AS ts, source, avg(temp_f) AS temp_f, avg(temp_c) AS temp_c
    FROM fetch_temperature_by_mode t
    WHERE t.ts BETWEEN TIMESTAMP '2025-08-08' AND TIMESTAMP '2025-09-07 23:59:59'
    GROUP BY 1, 2, 3
)
SELECT location, ts, temp_f, temp_c, region, region_source, demand_mw,
       hourly.source AS temperature_source, demand.source AS demand_source,
       hour(ts)::INT AS hour, (isodow(ts) - 1)::INT AS day_of_week, month(ts)::INT AS month,
       isodow(ts) > 5 AS is_weekend, week(ts)::INT AS week_of_year, dayofyear(ts)::INT AS day_of_year
FROM hourly JOIN sites USING (location) JOIN fetch_demand_with_fallback demand USING (region, ts)
