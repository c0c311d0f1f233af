-- Accidents by (region, state), by region, and in total.
SELECT CASE GROUPING(l.region, s.state) WHEN 0 THEN 'state' WHEN 1 THEN 'region' ELSE 'total' END AS level,
       l.region, s.state, count(*) AS accidents
FROM silver s LEFT JOIN state_lookup l ON s.state = l.state
GROUP BY ROLLUP (l.region, s.state)
