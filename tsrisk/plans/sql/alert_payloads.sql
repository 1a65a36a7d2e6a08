-- uses: alert_texts
SELECT request_id, alerted_at, location, region, risk_level, message,
       list_sort(list_distinct(json_keys(extras))) AS extra_names,
       format('[{}] [ALERT] | {} / GRID {} | Temp={}°F | Demand={} MW | Risk={}/100 (threshold={}) | {}',
              alerted_at, location, region, temp_text, demand_text, risk_text, threshold_text, message) AS line
FROM alert_texts
