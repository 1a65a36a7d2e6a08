-- uses: agent_replay
SELECT location, row_number() OVER (PARTITION BY location ORDER BY ts, row_id) AS alert_no, row_id, ts,
       predicted_demand_mw, risk_score, threshold,
       CASE WHEN risk_score >= 85 THEN 'CRITICAL' WHEN risk_score >= 70 THEN 'HIGH' ELSE 'ELEVATED' END AS alert_level
FROM agent_replay JOIN site_hours USING (row_id, location)
WHERE alert_sent
