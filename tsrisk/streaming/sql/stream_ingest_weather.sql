-- uses: archive_pairs
WITH marked AS (
    SELECT response_id, row_number() OVER (PARTITION BY location, ts ORDER BY response_id, place) = 1 AS is_new
    FROM archive_pairs
)
SELECT response_id, location,
       CASE WHEN bool_or(times IS NULL OR temps IS NULL) THEN 'quarantined' WHEN count(is_new) = 0 THEN 'empty'
            ELSE 'ok' END AS status,
       count(is_new) AS pairs, count(*) FILTER (is_new) AS new_rows
FROM archive_answers LEFT JOIN marked USING (response_id)
GROUP BY response_id, location
