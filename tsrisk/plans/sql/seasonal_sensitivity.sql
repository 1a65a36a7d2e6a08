-- uses: usable_hours, calendar_columns
SELECT region, season, count(*) AS n_samples,
       if(min(temp_f) < max(temp_f) AND min(demand_mw) < max(demand_mw), corr(demand_mw, temp_f), NULL) AS pearson_r,
       if(min(temp_f) < max(temp_f), regr_slope(demand_mw, temp_f), NULL) AS slope_mw_per_f,
       avg(demand_mw) - slope_mw_per_f * avg(temp_f) AS intercept_mw,
       1000 * slope_mw_per_f / nullif(avg(demand_mw), 0) AS slope_pct_per_10f,
       (pearson_r < 0.2) IS TRUE AS sign_warning
FROM usable_hours JOIN calendar_columns USING (row_id)
GROUP BY region, season
HAVING n_samples >= 24
