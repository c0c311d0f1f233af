-- Silver rows left-joined to state attributes on the state code.
SELECT s.state, s.id, s.severity, s.start_time, s.year, s.month,
       l.state_name, l.region, l.population, l.land_area_sq_mi
FROM silver s LEFT JOIN state_lookup l ON s.state = l.state
