-- uses: usable_hours
WITH moments AS (
    SELECT location, count(*) AS n_samples, max(ts) AS last_ts, avg(demand_mw) AS mean_demand_mw,
           corr(demand_mw, temp_f) AS r, regr_slope(demand_mw, temp_f) AS slope,
           count(*) >= 24 AND min(temp_f) < max(temp_f) AND min(demand_mw) < max(demand_mw) AS known
    FROM usable_hours GROUP BY location
)
SELECT location, n_samples, last_ts, mean_demand_mw, if(known, r, NULL) AS pearson_r,
       if(known, slope, NULL) AS slope_mw_per_f, known AND r < 0.2 AS sign_warning
FROM moments
