-- uses: usable_hours
WITH found AS (
    SELECT location, coalesce(risk_threshold, 70) AS threshold,
           list_filter([if(location IN (SELECT location FROM temp_readings), NULL, 'temperature readings'),
                        if(region IN (SELECT region FROM demand_readings), NULL, 'demand readings'),
                        if(location IN (SELECT location FROM site_hours), NULL, 'combined dataset'),
                        if(location IN (SELECT location FROM site_models), NULL, 'model artifact')],
                       lambda input: input IS NOT NULL) AS missing,
           (SELECT count(*) FROM usable_hours u WHERE u.location = s.location) AS usable_rows
    FROM sites s
)
SELECT location, missing, usable_rows, greatest(usable_rows - 24, 0) AS feature_rows,
       usable_rows >= 24 AS can_analyse, usable_rows >= 124 AS can_train,
       NOT list_has_any(missing, ['combined dataset', 'model artifact'])
           AND isfinite(threshold) AND threshold BETWEEN 0 AND 100 AS can_replay
FROM found
