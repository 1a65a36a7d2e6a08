-- uses: feature_table
WITH vectors AS (
    SELECT row_id, f.location, if(place - 24 <= (site_rows - 24) * 4 // 5, 'train', 'test') AS split,
           [hour, day_of_week, month, is_weekend, f.temp_f, temp_rolling_3h, temp_rolling_24h, temp_delta_6h,
            temp_delta_24h, season] AS vector
    FROM feature_table f JOIN usable_hours USING (row_id)
    WHERE site_rows >= 124
), cells AS (
    SELECT row_id, location, split, unnest(vector) AS value, generate_subscripts(vector, 1) AS feature FROM vectors
), scaling AS (
    SELECT location, feature, avg(value) AS centre, if(max(value) - min(value) > 1e-9, stddev_pop(value), 1) AS scale
    FROM cells WHERE split = 'train' GROUP BY location, feature
)
SELECT row_id, location, split,
       list(if(abs(value - centre) / scale < 1e-9, 0, (value - centre) / scale) ORDER BY feature) AS features
FROM cells JOIN scaling USING (location, feature)
GROUP BY row_id, location, split
