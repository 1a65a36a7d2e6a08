WITH latest AS (
    SELECT location, reading_id, ts, temp_f
    FROM temp_readings
    WHERE ts IS NOT NULL AND isfinite(temp_f)
    QUALIFY row_number() OVER (PARTITION BY location ORDER BY ts DESC, reading_id) = 1
)
SELECT latest.*, predicted_demand_mw, risk_score, coalesce(risk_level, 'unknown') AS risk_level
FROM latest LEFT JOIN $served_scores(latest) scored USING (location)
