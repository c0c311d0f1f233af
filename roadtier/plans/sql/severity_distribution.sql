-- Accidents and share per severity.
SELECT severity, count(*) AS accidents, count(*) / sum(count(*)) OVER () AS share
FROM silver GROUP BY severity
