-- Accidents per 100,000 residents for each state and year.
SELECT a.state, a.year, a.accidents, r.population,
       CASE WHEN r.population > 0 THEN a.accidents * 100000 / r.population END AS accidents_per_100k
FROM (SELECT state, year, count(*) AS accidents FROM silver GROUP BY state, year) a
LEFT JOIN (SELECT state, max(population) AS population FROM state_lookup GROUP BY state) r ON r.state = a.state
