-- The unrounded score of the demand d in the rows of $rows, which also carry their site's percentiles.
SELECT * EXCLUDE (q50, q75, q90, q95),
       CASE WHEN d < q50 THEN if(q50 < 0, 0, greatest(0, 30 * d / q50))
            WHEN d < q75 THEN 30 + 30 * (d - q50) / (q75 - q50)
            WHEN d < q90 THEN 60 + 20 * (d - q75) / (q90 - q75)
            WHEN d < q95 THEN 80 + 10 * (d - q90) / (q95 - q90)
            ELSE least(100, 90 + 50 * (d - q95) / greatest(q95, 1)) END AS score
FROM (SELECT *, coalesce(nullif(p50, 0), 10000) AS q50, coalesce(nullif(p75, 0), 15000) AS q75,
                coalesce(nullif(p90, 0), 20000) AS q90, coalesce(nullif(p95, 0), 25000) AS q95
      FROM $rows)
