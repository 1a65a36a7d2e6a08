-- uses: snapshot_means
SELECT location, ts, snapshot_id, tiles, round(mean_c * 9 / 5 + 32, 2) AS temp_f, round(mean_c, 2) AS temp_c
FROM snapshot_means
WHERE usable
QUALIFY row_number() OVER (PARTITION BY location, ts ORDER BY snapshot_id) = 1
