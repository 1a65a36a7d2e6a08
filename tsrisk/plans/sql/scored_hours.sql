WITH measured AS (FROM site_hours WHERE isfinite(temp_f))
SELECT *, format('[{}] {} | temp={}°F | demand≈{:,}MW | risk={:.1f} | level={}',
                 strftime(ts, '%Y-%m-%d %H:%M'), if(risk_score >= 70, 'ALERT', 'ok'),
                 round(temp_f::DECIMAL(38, 10), 1)::VARCHAR, round(predicted_demand_mw)::BIGINT,
                 risk_score, risk_level) AS line
FROM $served_scores(measured)
