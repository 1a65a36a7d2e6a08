-- uses: ingest_weather_responses, ingest_tile_snapshots
WITH modes AS (
    SELECT location, lower(coalesce(temp_mode, 'archive')) AS mode,
           location IN (SELECT location FROM snapshot_means GROUP BY location HAVING bool_and(usable)) AS tiles_work
    FROM sites
)
SELECT location, ts, temp_f, temp_c, 'archive' AS source, mode = 'tiles' AS fell_back
FROM ingest_weather_responses JOIN modes USING (location)
WHERE mode = 'archive' OR (mode = 'tiles' AND NOT tiles_work)
UNION ALL
SELECT location, ts, temp_f, temp_c, 'tiles', false
FROM ingest_tile_snapshots JOIN modes USING (location)
WHERE mode = 'tiles' AND tiles_work
