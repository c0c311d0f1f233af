-- Accidents per region and severity through the state lookup.
SELECT l.region, s.severity, count(*) AS accidents
FROM silver s LEFT JOIN state_lookup l ON s.state = l.state
GROUP BY l.region, s.severity
