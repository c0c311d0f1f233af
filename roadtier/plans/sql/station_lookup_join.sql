-- Silver rows left-joined to weather-station attributes on the station code.
SELECT s.airport_code, s.id, s.start_time, s.state, l.station_name, l.state AS station_state,
       l.latitude, l.longitude, l.elevation_ft
FROM silver s LEFT JOIN station_lookup l ON s.airport_code = l.airport_code
