SELECT response_id, location,
       if(json_type(doc, '$.hourly.time') = 'ARRAY', doc ->> '$.hourly.time[*]', NULL) AS times,
       if(json_type(doc, '$.hourly.temperature_2m') = 'ARRAY', doc ->> '$.hourly.temperature_2m[*]', NULL) AS temps
FROM (SELECT *, if(json_valid(body), body, NULL)::JSON AS doc FROM weather_responses)
