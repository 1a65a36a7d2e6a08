-- uses: risk_scores
WITH trends AS (
    SELECT row_id, location, ts, temp_f, avg(temp_f) OVER (along ROWS 2 PRECEDING) AS temp_rolling_3h,
           if(row_number() OVER along >= 6, avg(temp_f) OVER (along ROWS 23 PRECEDING), temp_f) AS temp_rolling_24h,
           coalesce(temp_f - lag(temp_f, 6) OVER along, 0) AS temp_delta_6h,
           coalesce(temp_f - lag(temp_f, 24) OVER along, 0) AS temp_delta_24h
    FROM site_hours
    WHERE isfinite(temp_f)
    WINDOW along AS (PARTITION BY location ORDER BY ts, row_id)
)
SELECT row_id, h.location, h.predicted_demand_mw, h.risk_score, h.risk_level, served.risk_score AS served_score,
       (h.risk_score >= 70) <> (served.risk_score >= 70) AS trigger_differs
FROM $scores_from_trends(trends) h JOIN risk_scores served USING (row_id)
