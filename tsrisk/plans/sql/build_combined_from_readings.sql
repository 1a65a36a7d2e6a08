-- uses: hourly_temperature, hourly_demand
SELECT location, ts, temp_f, temp_c, region, region_source, demand_mw,
       hour(ts)::INT AS hour, (isodow(ts) - 1)::INT AS day_of_week, month(ts)::INT AS month,
       isodow(ts) > 5 AS is_weekend, week(ts)::INT AS week_of_year, dayofyear(ts)::INT AS day_of_year
FROM hourly_temperature JOIN sites USING (location) JOIN hourly_demand USING (region, ts)
