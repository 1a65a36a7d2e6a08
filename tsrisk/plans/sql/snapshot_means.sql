WITH tiles AS (
    SELECT snapshot_id, unnest(result.map_data.features).properties AS p FROM tile_snapshots
), valued AS (
    SELECT snapshot_id,
           list_filter([p.temperature, p.temp, p.value, p.temperature_celsius], lambda c: isfinite(c))[1] AS celsius
    FROM tiles
)
SELECT snapshot_id, location, ts, count(celsius)::INT AS tiles, avg(celsius) AS mean_c,
       coalesce(lower(status) IN ('completed', 'succeeded') AND count(celsius) > 0, false) AS usable
FROM tile_snapshots LEFT JOIN valued USING (snapshot_id)
GROUP BY snapshot_id, location, ts, status
