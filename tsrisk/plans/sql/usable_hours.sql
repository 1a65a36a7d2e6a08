SELECT *, row_number() OVER (PARTITION BY location ORDER BY ts, row_id) AS place,
          row_number() OVER (PARTITION BY location ORDER BY ts DESC, row_id DESC) AS recency,
          count(*) OVER (PARTITION BY location) AS site_rows
FROM site_hours
WHERE isfinite(temp_f) AND isfinite(demand_mw)
