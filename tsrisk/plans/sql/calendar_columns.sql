SELECT row_id, ts, hour(ts)::INT AS hour, (isodow(ts) - 1)::INT AS day_of_week, month(ts)::INT AS month,
       isodow(ts) > 5 AS is_weekend, week(ts)::INT AS week_of_year, dayofyear(ts)::INT AS day_of_year,
       [0, 0, 1, 1, 1, 2, 2, 2, 3, 3, 3, 0][month(ts)] AS season
FROM site_hours
