-- uses: scored_hours
WITH marked AS (
    SELECT *, (ts - lag(ts) OVER (PARTITION BY location ORDER BY ts) <= INTERVAL 1 HOUR) IS NOT TRUE AS opens
    FROM scored_hours WHERE risk_score >= 70
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY location ORDER BY ts) AS episode FROM marked
)
SELECT location, min(ts) AS start_ts, max(ts) AS end_ts, count(DISTINCT ts) AS hours, max(risk_score) AS peak_risk,
       first(ts ORDER BY risk_score DESC, ts) AS peak_ts, max(predicted_demand_mw) AS peak_demand_mw
FROM numbered
GROUP BY location, episode
