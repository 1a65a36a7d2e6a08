WITH readings AS (
    SELECT 'temperature' AS feed, location AS series, ts, reading_id,
           isfinite(temp_f) IS TRUE AS finite, finite AS good
    FROM temp_readings
    UNION ALL
    SELECT 'demand', region, ts, reading_id, isfinite(demand_mw) IS TRUE AS finite, finite AND demand_mw > 0
    FROM demand_readings
), fates AS (
    SELECT feed, series, bool_or(good) OVER (PARTITION BY feed, series, ts) AS had_good,
           CASE WHEN ts IS NULL THEN 'time'
                WHEN row_number() OVER (PARTITION BY feed, series, ts ORDER BY reading_id) > 1 THEN 'repeat'
                WHEN NOT finite THEN 'value' WHEN NOT good THEN 'sign' ELSE 'kept' END AS fate
    FROM readings
)
SELECT feed, series, count(*) AS raw_rows, count(*) FILTER (fate = 'time') AS no_time,
       count(*) FILTER (fate = 'repeat') AS repeats, count(*) FILTER (fate = 'value') AS no_value,
       count(*) FILTER (fate = 'sign') AS not_positive, count(*) FILTER (fate = 'kept') AS kept,
       count(*) FILTER (fate IN ('value', 'sign') AND had_good) AS lost_good
FROM fates
GROUP BY feed, series
