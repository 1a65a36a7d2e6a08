-- uses: agency_answers
WITH elements AS (
    SELECT page_id, region, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM (SELECT *, json_extract(doc, '$.response.data[*]') AS items FROM agency_answers)
)
SELECT page_id, region, place, try_strptime(item ->> 'period', '%Y-%m-%dT%H') AS ts,
       try_cast(item ->> 'value' AS DOUBLE) AS demand_mw
FROM elements
WHERE regexp_full_match(item ->> 'period', '\d{4}-\d\d-\d\dT\d\d') AND ts IS NOT NULL AND isfinite(demand_mw)
