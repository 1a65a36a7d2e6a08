-- uses: clean_temperature, clean_demand
WITH temperature AS (
    SELECT date_trunc('hour', c.ts) AS ts, first(location ORDER BY c.ts, reading_id) AS location,
           avg(temp_f) AS temp_f, count(*) AS temp_count
    FROM clean_temperature c GROUP BY 1
), demand AS (
    SELECT date_trunc('hour', c.ts) AS ts, first(region ORDER BY c.ts, reading_id) AS region,
           avg(demand_mw) AS demand_mw, count(*) AS demand_count
    FROM clean_demand c GROUP BY 1
)
SELECT * FROM temperature JOIN demand USING (ts)
