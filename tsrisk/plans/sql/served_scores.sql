-- The deployed models' verdict on the rows of $rows, which carry a time and a temperature but no history.
WITH steady AS (
    SELECT *, temp_f AS temp_rolling_3h, temp_f AS temp_rolling_24h, 0 AS temp_delta_6h, 0 AS temp_delta_24h FROM $rows
)
SELECT * FROM $scores_from_trends(steady)
