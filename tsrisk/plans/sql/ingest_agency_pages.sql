-- uses: agency_entries
SELECT region, ts, 'AGENCY' AS region_source, demand_mw
FROM agency_entries
QUALIFY row_number() OVER (PARTITION BY region, ts ORDER BY page_id, place) = 1 AND demand_mw > 0
