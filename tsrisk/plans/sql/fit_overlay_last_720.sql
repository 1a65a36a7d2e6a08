-- uses: usable_hours
WITH lines AS (
    SELECT location, regr_slope(demand_mw, temp_f) AS slope, regr_intercept(demand_mw, temp_f) AS intercept
    FROM usable_hours
    GROUP BY location
    HAVING count(*) >= 24 AND min(temp_f) < max(temp_f)
)
SELECT row_id, location, ts, temp_f, demand_mw, intercept + slope * temp_f AS fitted_mw
FROM usable_hours JOIN lines USING (location)
WHERE recency <= 720
