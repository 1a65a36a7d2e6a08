-- The deployed models' verdict on the rows of $rows, which carry a time, a temperature and its four trends.
WITH predicted AS (
    SELECT r.*, p50, p75, p90, p95,
           intercept + w_hour * hour(ts) + w_day_of_week * (isodow(ts) - 1) + w_month * month(ts)
               + w_is_weekend * (isodow(ts) > 5)::INT + w_temp_f * temp_f
               + w_temp_rolling_3h * temp_rolling_3h + w_temp_rolling_24h * temp_rolling_24h
               + w_temp_delta_6h * temp_delta_6h + w_temp_delta_24h * temp_delta_24h
               + w_season * (month(ts) % 12 // 3) AS d
    FROM $rows r JOIN site_models USING (location)
)
SELECT *, round(d, 1) + 0 AS predicted_demand_mw, round(score, 1) AS risk_score,
       CASE WHEN score < 50 THEN 'normal' WHEN score < 70 THEN 'elevated' WHEN score < 85 THEN 'high'
            ELSE 'critical' END AS risk_level
FROM $risk_curve(predicted)
