-- uses: archive_pairs
SELECT location, ts, round(value::DECIMAL(38, 10), 2)::DOUBLE AS temp_f, round((value - 32) * 5 / 9, 2) AS temp_c
FROM archive_pairs
QUALIFY row_number() OVER (PARTITION BY location, ts ORDER BY response_id, place) = 1
