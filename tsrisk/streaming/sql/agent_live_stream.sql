WITH settings AS (
    SELECT location, if(poll_seconds > 0, poll_seconds, 300)::BIGINT * 1000000 AS period,
           coalesce(risk_threshold, 70) AS threshold, coalesce(cooldown_minutes, 60) AS cooldown
    FROM site_models LEFT JOIN sites USING (location) WHERE isfinite(threshold) AND threshold BETWEEN 0 AND 100
), nearby_polls AS (
    SELECT *, make_timestamp(unnest(generate_series(epoch_us(ts) // period * period,
                                                    epoch_us(ts) + 3600000000, period))) AS polled_at
    FROM temp_readings JOIN settings USING (location)
), seen AS (
    FROM nearby_polls
    WHERE ts <= polled_at AND received_at <= polled_at
    QUALIFY row_number() OVER (PARTITION BY location, polled_at, ts ORDER BY reading_id) = 1 AND isfinite(temp_f)
), polls AS (
    SELECT location, polled_at AS ts, threshold, cooldown, max(seen.ts) AS reading_ts,
           arg_max(temp_f, seen.ts) AS temp_f, row_number() OVER (ORDER BY polled_at, location) AS id
    FROM seen GROUP BY location, polled_at, threshold, cooldown
), decided AS (
    FROM $served_scores(polls)
), queue AS (
    SELECT location AS series, id AS place, id, ts, cooldown FROM decided WHERE risk_score >= threshold
)
SELECT location, ts AS polled_at, reading_ts, round(temp_f::DECIMAL(38, 10), 1)::DOUBLE AS temp_f,
       predicted_demand_mw, risk_score, risk_level, risk_score >= threshold AS alert_triggered,
       id IN (SELECT id FROM $cooldown_survivors(queue)) AS alert_sent
FROM decided
