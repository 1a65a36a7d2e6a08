-- uses: forecast_24h
SELECT location, forecast_hour, clock, round(temp_f::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS temp_f,
       predicted_demand_mw, risk_score, risk_level
FROM forecast_24h
