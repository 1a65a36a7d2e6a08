WITH kept AS (
    FROM site_hours WHERE isfinite(temp_f)
    QUALIFY row_number() OVER (PARTITION BY location, ts ORDER BY row_id) = 1
)
SELECT k.location, k.ts, k.temp_f,
       avg(p.temp_f) FILTER (p.ts > k.ts - INTERVAL 3 HOUR) AS temp_rolling_3h,
       if(count(*) FILTER (p.ts > k.ts - INTERVAL 24 HOUR) >= 6,
          avg(p.temp_f) FILTER (p.ts > k.ts - INTERVAL 24 HOUR), NULL) AS temp_rolling_24h,
       count(*) FILTER (p.ts > k.ts - INTERVAL 24 HOUR) AS rows_24h,
       k.temp_f - max(p.temp_f) FILTER (p.ts = k.ts - INTERVAL 6 HOUR) AS temp_delta_6h,
       k.temp_f - max(p.temp_f) FILTER (p.ts = k.ts - INTERVAL 24 HOUR) AS temp_delta_24h
FROM kept k JOIN kept p ON p.location = k.location AND p.ts BETWEEN k.ts - INTERVAL 24 HOUR AND k.ts
GROUP BY k.location, k.ts, k.temp_f
