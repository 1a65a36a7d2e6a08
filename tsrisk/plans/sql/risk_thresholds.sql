-- uses: usable_hours
SELECT location, count(*) AS row_count,
       quantile_cont(demand_mw, 0.5) AS p50, quantile_cont(demand_mw, 0.6) AS p60,
       quantile_cont(demand_mw, 0.7) AS p70, quantile_cont(demand_mw, 0.75) AS p75,
       quantile_cont(demand_mw, 0.8) AS p80, quantile_cont(demand_mw, 0.85) AS p85,
       quantile_cont(demand_mw, 0.9) AS p90, quantile_cont(demand_mw, 0.95) AS p95,
       quantile_cont(demand_mw, 0.99) AS p99, min(demand_mw) AS demand_min, max(demand_mw) AS demand_max
FROM usable_hours
WHERE place > 24
GROUP BY location
