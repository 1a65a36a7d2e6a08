WITH lines AS (
    SELECT file_id, location, unnest(texts) AS line, generate_subscripts(texts, 1)::INT AS line_no
    FROM (SELECT *, string_split_regex(content, '\r?\n') AS texts FROM csv_uploads)
), split AS (
    SELECT *, list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                             lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)) AS cells
    FROM lines
), picked AS (
    SELECT l.file_id, l.line_no, l.location, l.cells[list_position(h.cells, 'timestamp')] AS stamp,
           try_strptime(stamp, '%Y-%m-%d %H:%M:%S') AS ts,
           try_cast(l.cells[list_position(h.cells, 'temp_f')] AS DOUBLE) AS temp_f,
           try_cast(l.cells[list_position(h.cells, 'demand_mw')] AS DOUBLE) AS demand_mw,
           try_cast(regexp_extract(l.cells[list_position(h.cells, 'hour')], '^\d+$') AS INT) AS given_hour
    FROM split l JOIN split h ON h.file_id = l.file_id AND h.line_no = 1
    WHERE l.line_no > 1 AND len(l.cells) = len(h.cells)
)
SELECT file_id, line_no, location, ts, temp_f, demand_mw, if(given_hour <= 23, given_hour, hour(ts))::INT AS hour,
       (isodow(ts) - 1)::INT AS day_of_week, month(ts)::INT AS month
FROM picked
WHERE length(stamp) = 19 AND ts IS NOT NULL AND isfinite(temp_f) AND isfinite(demand_mw)
