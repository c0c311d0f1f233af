-- Accidents per state, year, month and severity in Silver.
SELECT state, year, month, severity, count(*) AS accidents
FROM silver GROUP BY state, year, month, severity
