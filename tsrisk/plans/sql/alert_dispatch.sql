WITH routed AS (
    SELECT location AS series, request_id AS place, request_id AS id, ts, coalesce(cooldown_minutes, 60) AS cooldown,
           list_sort(list_distinct(list_transform(string_split(coalesce(alert_backends, 'log'), ','),
                                                  lambda backend: nullif(trim(backend, ' '), '')))) AS backends,
           if(webhook_up IS FALSE, ['log'], ['log', 'webhook']) AS working
    FROM alert_requests LEFT JOIN sites USING (location)
), queue AS (
    FROM routed WHERE list_has_any(backends, working)
), sent AS (
    FROM queue SEMI JOIN $cooldown_survivors(queue) USING (id)
)
SELECT r.id AS request_id, r.series AS location, r.ts,
       CASE WHEN r.id = s.id THEN 'sent' WHEN r.ts < s.ts + to_minutes(r.cooldown) THEN 'suppressed'
            ELSE 'failed' END AS outcome,
       if(outcome = 'suppressed', [], list_filter(r.backends, lambda b: list_contains(r.working, b))) AS accepted,
       if(outcome = 'suppressed', [], list_filter(r.backends, lambda b: NOT list_contains(r.working, b))) AS refused
FROM routed r ASOF LEFT JOIN sent s ON s.series = r.series AND r.place >= s.place
