-- uses: parse_decision_log, parse_alert_log
SELECT location, ts::DATE AS day, count(*) FILTER (decided AND alerted) AS delivered,
       count(*) FILTER (alerted IS NULL) AS not_sent, count(*) FILTER (decided IS NULL) AS unexplained
FROM (SELECT DISTINCT location, ts, true AS decided FROM parse_decision_log WHERE alert_triggered)
FULL JOIN (SELECT DISTINCT location, ts, true AS alerted FROM parse_alert_log) USING (location, ts)
GROUP BY 1, 2
