-- uses: clean_demand
SELECT region, date_trunc('hour', c.ts) AS ts, count(*) AS readings, avg(demand_mw) AS demand_mw,
       coalesce(arg_min(region_source, c.ts) FILTER (region_source IS NOT NULL), region) AS region_source
FROM clean_demand c
GROUP BY 1, 2
