WITH queue AS (
    SELECT location AS series, row_number() OVER (ORDER BY ts, request_id) AS place, request_id AS id, ts,
           60 AS cooldown
    FROM alert_requests
), sent AS (
    FROM queue SEMI JOIN $cooldown_survivors(queue) USING (id)
)
SELECT q.id AS request_id, q.series AS location, q.ts, q.id = s.id AS sent, nullif(s.id, q.id) AS blocked_by,
       if(q.id = s.id, NULL, 3600 - date_diff('microsecond', s.ts, q.ts) / 1e6) AS remaining_seconds
FROM queue q ASOF JOIN sent s ON s.series = q.series AND q.place >= s.place
