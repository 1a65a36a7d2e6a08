-- uses: usable_hours
SELECT row_id, location, ts, row_number() OVER (ORDER BY ts, row_id) - 1 AS row_index,
       if(row_index < count(*) OVER () * 4 // 5, 'train', 'test') AS split
FROM usable_hours
WHERE place > 24
