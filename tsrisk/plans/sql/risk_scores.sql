-- uses: scored_hours
SELECT row_id, location, ts, predicted_demand_mw, risk_score, risk_level FROM scored_hours
