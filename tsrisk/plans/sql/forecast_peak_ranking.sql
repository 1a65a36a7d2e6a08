-- uses: forecast_24h
WITH peaks AS (
    SELECT location, max(risk_score) AS peak_risk, first(ts ORDER BY risk_score DESC, ts) AS peak_ts,
           (count(*) FILTER (risk_score >= 70))::INT AS alert_hours, min(ts) FILTER (risk_score >= 70) AS first_alert_ts
    FROM forecast_24h GROUP BY location
)
SELECT region, (row_number() OVER most_urgent_first)::INT AS place, peaks.*
FROM peaks JOIN sites USING (location)
WINDOW most_urgent_first AS (PARTITION BY region ORDER BY peak_risk DESC, alert_hours DESC, location)
QUALIFY place <= 3
