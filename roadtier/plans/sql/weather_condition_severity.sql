-- Counts, mean severity and severe share per normalised weather condition.
SELECT lower(trim(weather_condition, ' ')) AS condition, count(*) AS accidents,
       avg(severity) AS mean_severity,
       count(*) FILTER (WHERE severity IN (3, 4)) / count(*) AS severe_share
FROM silver GROUP BY 1
