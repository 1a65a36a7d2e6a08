-- The ids of those rows of $rows (series, place, id, ts, cooldown) that are sent, taking each series by place.
WITH RECURSIVE passed AS (
    SELECT series, min(place) AS place, arg_min(id, place) AS id, arg_min(ts, place) AS ts FROM $rows GROUP BY series
    UNION ALL
    SELECT r.series, min(r.place), arg_min(r.id, r.place), arg_min(r.ts, r.place)
    FROM passed p JOIN $rows r ON r.series = p.series AND r.place > p.place AND r.ts >= p.ts + to_minutes(r.cooldown)
    GROUP BY r.series
)
SELECT series, id FROM passed
