-- Ids delivered more than once: copies and distinct versions over all 45 columns.
SELECT id, CAST(sum(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS versions
FROM (
  SELECT id, severity, start_time, end_time, start_lat, start_lng, end_lat, end_lng, distance_mi, description, street, city, county, state, zipcode, country, timezone, airport_code, weather_timestamp, temperature_f, wind_chill_f, humidity_pct, pressure_in, visibility_mi, wind_direction, wind_speed_mph, precipitation_in, weather_condition, amenity, bump, crossing, give_way, junction, no_exit, railway, roundabout, station, stop, traffic_calming, traffic_signal, turning_loop, sunrise_sunset, civil_twilight, nautical_twilight, astronomical_twilight, count(*) AS n
  FROM accident_reports
  WHERE id IS NOT NULL
  GROUP BY ALL
) v
GROUP BY id
HAVING sum(n) > 1
