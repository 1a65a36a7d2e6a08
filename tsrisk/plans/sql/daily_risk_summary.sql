-- uses: scored_hours
SELECT region, ts::DATE AS day, count(DISTINCT location) AS locations,
       count(*) FILTER (risk_level = 'normal') AS normal_rows,
       count(*) FILTER (risk_level = 'elevated') AS elevated_rows,
       count(*) FILTER (risk_level = 'high') AS high_rows,
       count(*) FILTER (risk_level = 'critical') AS critical_rows,
       count(*) FILTER (risk_score >= 70) AS triggered_rows, max(risk_score) AS peak_risk,
       first(location ORDER BY risk_score DESC, ts, row_id) AS peak_location,
       first(ts ORDER BY risk_score DESC, ts, row_id) AS peak_ts
FROM scored_hours
GROUP BY 1, 2
