-- Accidents per state and the share with severity 3 or 4.
SELECT state, count(*) AS accidents,
       CAST(count(*) FILTER (WHERE severity IN (3, 4)) AS BIGINT) AS severe,
       count(*) FILTER (WHERE severity IN (3, 4)) / count(*) AS severe_share
FROM silver GROUP BY state
