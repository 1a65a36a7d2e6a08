-- uses: feature_table, scored_hours
WITH errors AS (
    SELECT location, 'history' AS mode, demand_mw, d - demand_mw AS error FROM $scores_from_trends(feature_table)
    UNION ALL
    SELECT location, 'served', demand_mw, d - demand_mw FROM scored_hours SEMI JOIN feature_table USING (row_id)
), metrics AS (
    SELECT location, mode, count(*) AS row_count, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
           avg(error) AS bias,
           if(min(demand_mw) < max(demand_mw), 1 - avg(error * error) / var_pop(demand_mw), NULL) AS r2
    FROM errors GROUP BY location, mode
)
SELECT *, row_number() OVER (PARTITION BY location ORDER BY rmse + if(mode = 'served', 1e-6, 0)) = 1 AS is_best
FROM metrics
