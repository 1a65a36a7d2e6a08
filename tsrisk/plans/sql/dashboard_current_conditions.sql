-- uses: recent_hours, risk_scores
SELECT now.location, now.ts, now.temp_f, now.demand_mw, now.temp_f - earlier.temp_f AS temp_change,
       now.demand_mw - earlier.demand_mw AS demand_change, predicted_demand_mw, risk_score,
       coalesce(risk_level, 'unknown') AS risk_level, risk_score >= 70 AS exceeds_threshold
FROM recent_hours now
LEFT JOIN recent_hours earlier ON earlier.location = now.location AND earlier.recency = 2
LEFT JOIN risk_scores ON risk_scores.row_id = now.row_id
WHERE now.recency = 1
