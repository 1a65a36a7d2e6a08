SELECT row_id, location, region, ts, if(isfinite(temp_f), temp_f, NULL) AS temp_f,
       if(isfinite(demand_mw), demand_mw, NULL) AS demand_mw
FROM site_hours
