-- uses: distinct_usable_hours
WITH fits AS (
    SELECT d.location, lag_hours, count(*) AS pairs,
           if(min(t.temp_f) < max(t.temp_f) AND min(d.demand_mw) < max(d.demand_mw),
              corr(d.demand_mw, t.temp_f), NULL) AS pearson_r
    FROM (SELECT *, unnest([0, 1, 2, 3, 6, 12, 24]) AS lag_hours FROM distinct_usable_hours) d
    JOIN distinct_usable_hours t ON t.location = d.location AND t.ts = d.ts - to_hours(lag_hours)
    GROUP BY 1, 2
    HAVING pairs >= 20
)
SELECT *, pearson_r IS NOT NULL AND row_number() OVER strongest_first = 1 AS is_best
FROM fits
WINDOW strongest_first AS (PARTITION BY location ORDER BY abs(round(pearson_r, 4)) DESC NULLS LAST, lag_hours)
