WITH queue AS (
    SELECT *, location AS series, row_number() OVER (PARTITION BY location ORDER BY request_id) AS place,
           request_id AS id, 60 AS cooldown
    FROM alert_requests
)
SELECT request_id, location, ts, risk_score,
       place - lag(place, 1, 0) OVER (PARTITION BY location ORDER BY place) - 1 AS suppressed_before
FROM queue SEMI JOIN $cooldown_survivors(queue) USING (id)
