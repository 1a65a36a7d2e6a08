-- uses: archive_answers
WITH zipped AS (
    SELECT response_id, location, unnest(times) AS stamp, try_cast(unnest(temps) AS DOUBLE) AS value,
           generate_subscripts(times, 1) AS place
    FROM archive_answers
), parts AS (
    SELECT *, regexp_extract(stamp, '^(\d{4}-\d\d-\d\dT\d\d:\d\d)(:\d\d)?(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?$',
                             ['clock', 'secs', 'sign', 'h', 'm']) AS p
    FROM zipped
)
SELECT response_id, location, place, value,
       try_strptime(p.clock || if(p.secs = '', ':00', p.secs), '%Y-%m-%dT%H:%M:%S')
           - to_minutes(if(p.sign = '', 0, try_cast(p.sign || p.h AS INT) * 60 + try_cast(p.sign || p.m AS INT))) AS ts
FROM parts
WHERE ts IS NOT NULL AND isfinite(value)
