-- The 100 tenth-of-a-degree cells with the most accidents.
SELECT CAST(row_number() OVER (ORDER BY accidents DESC, lat_cell, lng_cell) AS INTEGER) AS rank,
       lat_cell, lng_cell, accidents, severe
FROM (
  SELECT CAST(floor(start_lat * 10) AS BIGINT) AS lat_cell, CAST(floor(start_lng * 10) AS BIGINT) AS lng_cell,
         count(*) AS accidents, CAST(count(*) FILTER (WHERE severity IN (3, 4)) AS BIGINT) AS severe
  FROM silver GROUP BY 1, 2
) c
ORDER BY accidents DESC, lat_cell, lng_cell LIMIT 100
