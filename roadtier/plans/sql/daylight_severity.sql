-- Accidents and severe share by day or night.
SELECT sunrise_sunset, count(*) AS accidents,
       count(*) FILTER (WHERE severity IN (3, 4)) / count(*) AS severe_share
FROM silver GROUP BY sunrise_sunset
