-- Station codes used by Silver rows that the station lookup does not list.
SELECT airport_code, count(*) AS accidents, min(start_time) AS first_seen, max(start_time) AS last_seen
FROM silver
WHERE airport_code IS NOT NULL
  AND airport_code NOT IN (SELECT airport_code FROM station_lookup WHERE airport_code IS NOT NULL)
GROUP BY airport_code
