-- uses: usable_hours
WITH projected AS (
    SELECT location, step::INT AS forecast_hour, TIMESTAMP '2025-07-31 23:00:00' + to_hours(step) AS ts,
           latest + 8 * (sin(pi() * ((23 + step) % 24 - 6) / 12) - sin(pi() * (23 - 6) / 12)) AS temp_f
    FROM (SELECT location, temp_f AS latest, unnest(range(24)) AS step FROM usable_hours WHERE recency = 1)
)
SELECT location, forecast_hour, ts, strftime(ts, '%H:%M') AS clock, temp_f, predicted_demand_mw, risk_score, risk_level
FROM $served_scores(projected)
