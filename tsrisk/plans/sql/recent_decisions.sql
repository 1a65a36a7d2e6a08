-- uses: recent_hours, scored_hours
SELECT location, recency::INT AS recency, row_id, risk_score >= 70 AS is_alert, line
FROM recent_hours JOIN scored_hours USING (location, row_id)
WHERE recency <= 50
