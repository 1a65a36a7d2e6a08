-- uses: grid_answers
WITH elements AS (
    SELECT response_id, region, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM (SELECT *, json_extract(doc, '$.data[*]') AS items FROM grid_answers)
), fields AS (
    SELECT *, trim(item ->> 'OprDt') AS day_text, json_extract_string(item, '/' || region) AS zone_text,
           try_cast(regexp_extract(item ->> 'HourEnding', '^\s*(\d+)\s*(:|$)', 1) AS INT) AS ending
    FROM elements
)
SELECT response_id, region, place, ending,
       if(regexp_full_match(day_text, '\d{4}-\d\d-\d\d') AND ending BETWEEN 1 AND 24,
          try_cast(day_text AS DATE) + to_hours(ending - 1), NULL) AS hour_start,
       try_cast(coalesce(zone_text, item ->> 'TOTAL') AS DOUBLE) AS demand_mw,
       if(zone_text IS NULL, 'TOTAL_fallback', region) AS region_source
FROM fields
