WITH matched AS (
    SELECT line_id, location,
           regexp_extract(line, '(?s)^\[(\d{4}-\d\d-\d\d \d\d:\d\d) UTC\] \[ALERT\] \| (.*?) / GRID (.*?) \| '
                             || 'Temp=(-?\d+(?:\.\d+)?)°F \| Demand=(-?\d{1,3}(?:,\d{3})+|-?\d+) MW \| '
                             || 'Risk=(-?\d+(?:\.\d+)?)/100 \(threshold=(-?\d+(?:\.\d+)?)\) \| (.*)$',
                          ['stamp', 'place', 'region', 'temp', 'demand', 'risk', 'threshold', 'message']) AS f
    FROM log_lines WHERE log_name = 'alerts'
)
SELECT line_id, location, try_strptime(f.stamp, '%Y-%m-%d %H:%M') AS ts, f.place AS place, f.region AS region,
       try_cast(f.temp AS DOUBLE) AS temp_f, try_cast(replace(f.demand, ',', '') AS DOUBLE) AS demand_mw,
       try_cast(f.risk AS DOUBLE) AS risk_score, try_cast(f.threshold AS DOUBLE) AS threshold, f.message AS message
FROM matched
WHERE ts IS NOT NULL AND NOT contains(f.region, ' | Temp=')
