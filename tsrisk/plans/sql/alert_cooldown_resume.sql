-- uses: alert_cooldown
WITH runs AS (
    SELECT *, ts >= TIMESTAMP '2025-08-25 14:30:00' AS second_run,
           max(ts) FILTER (sent AND NOT second_run) OVER (PARTITION BY location) AS saved
    FROM alert_cooldown
)
SELECT location, count(*) FILTER (sent AND NOT second_run) AS sent_first,
       count(*) FILTER (sent AND second_run) AS sent_second,
       count(*) FILTER (second_run AND ts < saved + INTERVAL 60 MINUTE) AS held_by_state,
       saved AS saved_ts, max(ts) FILTER (sent) AS final_ts
FROM runs
GROUP BY location, saved
