-- uses: ingest_grid_responses, ingest_agency_pages
WITH paired AS (
    SELECT region, g.demand_mw AS grid, a.demand_mw AS agency, a.demand_mw - g.demand_mw AS difference
    FROM (FROM ingest_grid_responses WHERE region_source <> 'TOTAL_fallback') g
    FULL JOIN ingest_agency_pages a USING (region, ts)
)
SELECT region, count(grid) AS grid_hours, count(agency) AS agency_hours, count(difference) AS shared_hours,
       avg(difference) AS mean_diff_mw, avg(abs(difference)) AS mae_mw, max(abs(difference)) AS max_diff_mw
FROM paired
GROUP BY region
