WITH sources AS (
    SELECT location,
           (SELECT arg_max(source, reading_id) FROM temp_readings t WHERE t.location = s.location)
               AS temperature_source,
           (SELECT arg_max(source, reading_id) FROM demand_readings d WHERE d.region = s.region) AS demand_source
    FROM sites s
), kinds AS (
    SELECT *, ['REAL', 'SYNTHETIC'][1 + (lower(temperature_source) = 'simulate')::INT] AS temperature_kind,
              ['REAL', 'SYNTHETIC'][1 + (demand_source = 'Simulated')::INT] AS demand_kind
    FROM sources
)
SELECT location, temperature_source, demand_source, (temperature_kind <> demand_kind) IS TRUE AS source_mismatch,
       if(source_mismatch,
          format('DATA SOURCE MISMATCH: temperature is {} ({}) but demand is {} ({}). ',
                 temperature_kind, temperature_source, demand_kind, demand_source)
              || 'Correlation and model results may not reflect a genuine physical relationship. '
              || 'Force both sources to simulate or use both real sources before trusting results.',
          '') AS mismatch_message
FROM kinds
