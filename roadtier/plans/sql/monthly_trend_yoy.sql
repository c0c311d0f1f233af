-- Monthly counts against the same month a year earlier.
WITH m AS (SELECT year, month, count(*) AS accidents FROM silver GROUP BY year, month)
SELECT m.year, m.month, m.accidents, p.accidents AS prev_year_accidents,
       (m.accidents - p.accidents) / CAST(p.accidents AS DOUBLE) AS yoy_change
FROM m LEFT JOIN m p ON p.year = m.year - 1 AND p.month = m.month
