-- uses: ingest_grid_responses, ingest_agency_pages
WITH by_grid AS (
    SELECT region FROM grid_entries WHERE hour_start IS NOT NULL AND isfinite(demand_mw)
    EXCEPT SELECT region FROM grid_answers WHERE NOT readable
), by_agency AS (
    SELECT region FROM agency_entries
    EXCEPT SELECT region FROM agency_answers WHERE NOT readable
    EXCEPT SELECT region FROM by_grid
)
SELECT *, 'GRID' AS source FROM ingest_grid_responses SEMI JOIN by_grid USING (region)
UNION ALL
SELECT *, 'AGENCY' FROM ingest_agency_pages SEMI JOIN by_agency USING (region)
