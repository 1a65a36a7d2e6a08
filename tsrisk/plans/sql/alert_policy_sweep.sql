-- uses: risk_scores
WITH policies AS (
    SELECT threshold, unnest([60, 180, 720]) AS cooldown FROM (SELECT unnest([50, 65, 70, 85]) AS threshold)
), queue AS (
    SELECT *, dense_rank() OVER (ORDER BY threshold, cooldown, location) AS series,
           row_number() OVER (ORDER BY ts, row_id, threshold, cooldown) AS place, place AS id
    FROM risk_scores JOIN policies ON risk_score >= threshold
)
SELECT threshold, cooldown AS cooldown_minutes, count(queue.id) AS triggered, count(passed.id) AS sent,
       count(DISTINCT passed.series) AS locations
FROM policies
LEFT JOIN queue USING (threshold, cooldown)
LEFT JOIN $cooldown_survivors(queue) passed ON passed.id = queue.id
GROUP BY threshold, cooldown
