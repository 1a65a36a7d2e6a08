SELECT page_id, region, doc, coalesce(json_type(doc) = 'OBJECT', false) AS readable
FROM (SELECT *, if(json_valid(body), body, NULL)::JSON AS doc FROM agency_pages)
