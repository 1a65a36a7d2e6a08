WITH figures AS (
    SELECT request_id, location, risk_score, strftime(ts, '%Y-%m-%d %H:%M UTC') AS alerted_at,
           coalesce(nullif(r.region, ''), sites.region, '') AS region,
           if(json_valid(extra) AND regexp_matches(extra, '^\s*\{'), extra, '{}')::JSON AS extras,
           round(temp_f::DECIMAL(38, 10), 1)::VARCHAR AS temp_text,
           round(risk_score::DECIMAL(38, 10), 1)::VARCHAR AS risk_text,
           round(threshold::DECIMAL(38, 10), 1)::VARCHAR AS threshold_text,
           format('{:,}', round(demand_mw)::BIGINT) AS demand_text,
           CASE WHEN risk_score >= 85 THEN 'CRITICAL' WHEN risk_score >= 70 THEN 'HIGH' ELSE 'ELEVATED' END AS severity
    FROM alert_requests r LEFT JOIN sites USING (location)
)
SELECT *, if(json_type(extras, '$.risk_level') = 'VARCHAR', extras ->> 'risk_level', severity) AS risk_level,
       if(json_type(extras, '$.message') = 'VARCHAR', extras ->> 'message',
          format('Grid strain risk is {} at {}/100. Demand forecast ({} MW) exceeds threshold. ',
                 severity, round(risk_score)::BIGINT, demand_text)
              || 'Grid operators should prepare demand response measures.') AS message
FROM figures
