-- uses: scored_hours
WITH observed AS (
    SELECT location, risk_score >= 70 AS alerted, demand_mw AS d, p50, p75, p90, p95
    FROM scored_hours WHERE isfinite(demand_mw)
)
SELECT location, count(*) FILTER (alerted AND score >= 70) AS hits,
       count(*) FILTER (alerted AND score < 70) AS false_alarms,
       count(*) FILTER (NOT alerted AND score >= 70) AS misses,
       count(*) FILTER (NOT alerted AND score < 70) AS quiet,
       hits / nullif(hits + false_alarms, 0) AS "precision", hits / nullif(hits + misses, 0) AS recall
FROM $risk_curve(observed)
GROUP BY location
