-- uses: scored_hours
WITH decided AS (
    SELECT s.*, coalesce(risk_threshold, 70) AS threshold, coalesce(cooldown_minutes, 60) AS cooldown
    FROM scored_hours s LEFT JOIN sites USING (location)
    WHERE isfinite(threshold) AND threshold BETWEEN 0 AND 100
), queue AS (
    SELECT location AS series, row_number() OVER (ORDER BY ts, row_id) AS place, row_id AS id, ts, cooldown
    FROM decided WHERE risk_score >= threshold
)
SELECT row_id, location, strftime(ts, '%Y-%m-%d %H:%M') AS decided_at,
       round(temp_f::DECIMAL(38, 10), 1)::DOUBLE AS temp_f, predicted_demand_mw,
       if(isfinite(demand_mw) AND demand_mw <> 0, round(demand_mw), NULL) AS actual_demand_mw,
       risk_score, risk_level, threshold, risk_score >= threshold AS alert_triggered,
       row_id IN (SELECT id FROM $cooldown_survivors(queue)) AS alert_sent
FROM decided
