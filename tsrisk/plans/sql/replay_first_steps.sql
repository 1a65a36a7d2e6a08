-- uses: risk_scores
SELECT location, (row_number() OVER (PARTITION BY location ORDER BY ts, row_id))::INT AS step, row_id, ts,
       predicted_demand_mw, risk_score, risk_level, risk_score >= 65 AS alert_triggered
FROM risk_scores
QUALIFY step <= 48
