-- uses: distinct_usable_hours
WITH projected AS (
    SELECT a.location, step::INT AS forecast_hour, b.ts, b.temp_f AS true_temp_f, b.demand_mw,
           a.temp_f + 8 * (sin(pi() * (hour(b.ts) - 6) / 12) - sin(pi() * (hour(a.ts) - 6) / 12)) AS temp_f
    FROM (SELECT *, unnest(range(24)) AS step FROM distinct_usable_hours) a
    JOIN distinct_usable_hours b ON b.location = a.location AND b.ts = a.ts + to_hours(step)
)
SELECT forecast_hour, count(*) AS pairs, avg(abs(temp_f - true_temp_f)) AS temp_mae,
       avg(abs(d - demand_mw)) AS demand_mae, sqrt(avg((d - demand_mw) ** 2)) AS demand_rmse
FROM $served_scores(projected)
GROUP BY forecast_hour
