WITH observed AS (
    SELECT row_id, location, demand_mw AS d,
           quantile_cont(demand_mw, 0.5) OVER site AS p50, quantile_cont(demand_mw, 0.75) OVER site AS p75,
           quantile_cont(demand_mw, 0.9) OVER site AS p90, quantile_cont(demand_mw, 0.95) OVER site AS p95
    FROM site_hours
    WHERE isfinite(demand_mw)
    WINDOW site AS (PARTITION BY location)
)
SELECT row_id, location, d AS demand_mw, score AS risk_score,
       CASE WHEN score + 1e-9 < 50 THEN 'normal' WHEN score + 1e-9 < 70 THEN 'elevated'
            WHEN score + 1e-9 < 85 THEN 'high' ELSE 'critical' END AS risk_level
FROM $risk_curve(observed)
