WITH queue AS (
    SELECT *, 0 AS series, row_number() OVER (ORDER BY ts, request_id) AS place, request_id AS id, 60 AS cooldown
    FROM alert_requests
), sent AS (
    FROM queue SEMI JOIN $cooldown_survivors(queue) USING (id)
)
SELECT s.request_id, s.location, s.ts, count(*) - 1 AS suppressed,
       max(q.risk_score) FILTER (q.id <> s.id) AS peak_suppressed_risk
FROM queue q ASOF JOIN sent s ON q.place >= s.place
GROUP BY 1, 2, 3
