-- Per raw column: nulls, NaNs (doubles) and empty strings (text).
SELECT 1 AS position, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE id = '') AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 2 AS position, 'severity' AS column_name, count(*) FILTER (WHERE severity IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 3 AS position, 'start_time' AS column_name, count(*) FILTER (WHERE start_time IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 4 AS position, 'end_time' AS column_name, count(*) FILTER (WHERE end_time IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 5 AS position, 'start_lat' AS column_name, count(*) FILTER (WHERE start_lat IS NULL) AS nulls, CAST(count(*) FILTER (WHERE isnan(start_lat)) AS BIGINT) AS nans, CAST(0 AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 6 AS position, 'start_lng' AS column_name, count(*) FILTER (WHERE start_lng IS NULL) AS nulls, CAST(count(*) FILTER (WHERE isnan(start_lng)) AS BIGINT) AS nans, CAST(0 AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 7 AS position, 'end_lat' AS column_name, count(*) FILTER (WHERE end_lat IS NULL) AS nulls, CAST(count(*) FILTER (WHERE isnan(end_lat)) AS BIGINT) AS nans, CAST(0 AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 8 AS position, 'end_lng' AS column_name, count(*) FILTER (WHERE end_lng IS NULL) AS nulls, CAST(count(*) FILTER (WHERE isnan(end_lng)) AS BIGINT) AS nans, CAST(0 AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 9 AS position, 'distance_mi' AS column_name, count(*) FILTER (WHERE distance_mi IS NULL) AS nulls, CAST(count(*) FILTER (WHERE isnan(distance_mi)) AS BIGINT) AS nans, CAST(0 AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 10 AS position, 'description' AS column_name, count(*) FILTER (WHERE description IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE description = '') AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 11 AS position, 'street' AS column_name, count(*) FILTER (WHERE street IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE street = '') AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 12 AS position, 'city' AS column_name, count(*) FILTER (WHERE city IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE city = '') AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 13 AS position, 'county' AS column_name, count(*) FILTER (WHERE county IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE county = '') AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 14 AS position, 'state' AS column_name, count(*) FILTER (WHERE state IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE state = '') AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 15 AS position, 'zipcode' AS column_name, count(*) FILTER (WHERE zipcode IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE zipcode = '') AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 16 AS position, 'country' AS column_name, count(*) FILTER (WHERE country IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE country = '') AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 17 AS position, 'timezone' AS column_name, count(*) FILTER (WHERE timezone IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE timezone = '') AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 18 AS position, 'airport_code' AS column_name, count(*) FILTER (WHERE airport_code IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE airport_code = '') AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 19 AS position, 'weather_timestamp' AS column_name, count(*) FILTER (WHERE weather_timestamp IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 20 AS position, 'temperature_f' AS column_name, count(*) FILTER (WHERE temperature_f IS NULL) AS nulls, CAST(count(*) FILTER (WHERE isnan(temperature_f)) AS BIGINT) AS nans, CAST(0 AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 21 AS position, 'wind_chill_f' AS column_name, count(*) FILTER (WHERE wind_chill_f IS NULL) AS nulls, CAST(count(*) FILTER (WHERE isnan(wind_chill_f)) AS BIGINT) AS nans, CAST(0 AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 22 AS position, 'humidity_pct' AS column_name, count(*) FILTER (WHERE humidity_pct IS NULL) AS nulls, CAST(count(*) FILTER (WHERE isnan(humidity_pct)) AS BIGINT) AS nans, CAST(0 AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 23 AS position, 'pressure_in' AS column_name, count(*) FILTER (WHERE pressure_in IS NULL) AS nulls, CAST(count(*) FILTER (WHERE isnan(pressure_in)) AS BIGINT) AS nans, CAST(0 AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 24 AS position, 'visibility_mi' AS column_name, count(*) FILTER (WHERE visibility_mi IS NULL) AS nulls, CAST(count(*) FILTER (WHERE isnan(visibility_mi)) AS BIGINT) AS nans, CAST(0 AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 25 AS position, 'wind_direction' AS column_name, count(*) FILTER (WHERE wind_direction IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE wind_direction = '') AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 26 AS position, 'wind_speed_mph' AS column_name, count(*) FILTER (WHERE wind_speed_mph IS NULL) AS nulls, CAST(count(*) FILTER (WHERE isnan(wind_speed_mph)) AS BIGINT) AS nans, CAST(0 AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 27 AS position, 'precipitation_in' AS column_name, count(*) FILTER (WHERE precipitation_in IS NULL) AS nulls, CAST(count(*) FILTER (WHERE isnan(precipitation_in)) AS BIGINT) AS nans, CAST(0 AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 28 AS position, 'weather_condition' AS column_name, count(*) FILTER (WHERE weather_condition IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE weather_condition = '') AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 29 AS position, 'amenity' AS column_name, count(*) FILTER (WHERE amenity IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 30 AS position, 'bump' AS column_name, count(*) FILTER (WHERE bump IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 31 AS position, 'crossing' AS column_name, count(*) FILTER (WHERE crossing IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 32 AS position, 'give_way' AS column_name, count(*) FILTER (WHERE give_way IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 33 AS position, 'junction' AS column_name, count(*) FILTER (WHERE junction IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 34 AS position, 'no_exit' AS column_name, count(*) FILTER (WHERE no_exit IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 35 AS position, 'railway' AS column_name, count(*) FILTER (WHERE railway IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 36 AS position, 'roundabout' AS column_name, count(*) FILTER (WHERE roundabout IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 37 AS position, 'station' AS column_name, count(*) FILTER (WHERE station IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 38 AS position, 'stop' AS column_name, count(*) FILTER (WHERE stop IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 39 AS position, 'traffic_calming' AS column_name, count(*) FILTER (WHERE traffic_calming IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 40 AS position, 'traffic_signal' AS column_name, count(*) FILTER (WHERE traffic_signal IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 41 AS position, 'turning_loop' AS column_name, count(*) FILTER (WHERE turning_loop IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 42 AS position, 'sunrise_sunset' AS column_name, count(*) FILTER (WHERE sunrise_sunset IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE sunrise_sunset = '') AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 43 AS position, 'civil_twilight' AS column_name, count(*) FILTER (WHERE civil_twilight IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE civil_twilight = '') AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 44 AS position, 'nautical_twilight' AS column_name, count(*) FILTER (WHERE nautical_twilight IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE nautical_twilight = '') AS BIGINT) AS empties FROM accident_reports
UNION ALL
SELECT 45 AS position, 'astronomical_twilight' AS column_name, count(*) FILTER (WHERE astronomical_twilight IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE astronomical_twilight = '') AS BIGINT) AS empties FROM accident_reports
