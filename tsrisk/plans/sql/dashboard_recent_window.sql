-- uses: recent_hours
SELECT row_id, location, ts, temp_f, demand_mw, stale, recency <= 24 AS in_chart FROM recent_hours
