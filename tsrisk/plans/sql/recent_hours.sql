-- uses: usable_hours
SELECT *, max(ts) OVER (PARTITION BY location) < TIMESTAMP '2025-07-24 23:30:00' AS stale
FROM usable_hours
QUALIFY ts >= TIMESTAMP '2025-07-24 23:30:00' OR (stale AND recency <= 24)
