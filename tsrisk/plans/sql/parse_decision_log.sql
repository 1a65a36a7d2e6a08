WITH matched AS (
    SELECT line_id, location,
           regexp_extract(line, '^\[(\d{4}-\d\d-\d\d \d\d:\d\d)\] (ok|ALERT) \| temp=(-?\d+(?:\.\d+)?)°F \| '
                             || 'demand≈(-?\d{1,3}(?:,\d{3})+|-?\d+)MW \| risk=(-?\d+(?:\.\d+)?) \| '
                             || 'level=(normal|elevated|high|critical)$',
                          ['stamp', 'flag', 'temp', 'demand', 'risk', 'level']) AS f
    FROM log_lines WHERE log_name = 'decisions'
)
SELECT line_id, location, try_strptime(f.stamp, '%Y-%m-%d %H:%M') AS ts, f.flag = 'ALERT' AS alert_triggered,
       try_cast(f.temp AS DOUBLE) AS temp_f, try_cast(replace(f.demand, ',', '') AS DOUBLE) AS predicted_demand_mw,
       try_cast(f.risk AS DOUBLE) AS risk_score, f.level AS risk_level
FROM matched
WHERE ts IS NOT NULL
