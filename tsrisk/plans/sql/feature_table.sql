-- uses: usable_hours, calendar_columns
SELECT row_id, location, ts, hour, day_of_week, month, is_weekend::INT AS is_weekend, temp_f,
       avg(temp_f) OVER (along ROWS 2 PRECEDING) AS temp_rolling_3h,
       avg(temp_f) OVER (along ROWS 23 PRECEDING) AS temp_rolling_24h,
       temp_f - lag(temp_f, 6) OVER along AS temp_delta_6h, temp_f - lag(temp_f, 24) OVER along AS temp_delta_24h,
       season, demand_mw
FROM usable_hours JOIN calendar_columns USING (row_id, ts)
WINDOW along AS (PARTITION BY location ORDER BY place)
QUALIFY place > 24
