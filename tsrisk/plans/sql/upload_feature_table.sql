-- uses: csv_history_load
SELECT file_id, line_no, location, ts, hour, day_of_week, month, (day_of_week >= 5)::INT AS is_weekend, temp_f,
       avg(temp_f) OVER (along ROWS 2 PRECEDING) AS temp_rolling_3h,
       if(row_number() OVER along >= 6, avg(temp_f) OVER (along ROWS 23 PRECEDING), NULL) AS temp_rolling_24h,
       temp_f - lag(temp_f, 6) OVER along AS temp_delta_6h, temp_f - lag(temp_f, 24) OVER along AS temp_delta_24h,
       (month % 12 // 3)::INT AS season, demand_mw, row_number() OVER along <= 24 AS warm_up
FROM csv_history_load
WINDOW along AS (PARTITION BY file_id ORDER BY ts, line_no)
