-- Silver rows of accident_reports: trim and upper-case, require key values,
-- zero-fill weather, keep one row per id (latest start_time, lowest description
-- with nulls last, then the lowest severity, coordinates, end time, distance and
-- weather time, then the lowest remaining columns), then range-check and flag
-- temperature.
SELECT id, severity, start_time, end_time, start_lat, start_lng, end_lat, end_lng, distance_mi, description, street, city, county, state, zipcode, country, timezone, airport_code, weather_timestamp, temperature_f, wind_chill_f, humidity_pct, pressure_in, visibility_mi, wind_direction, wind_speed_mph, precipitation_in, weather_condition, amenity, bump, crossing, give_way, junction, no_exit, railway, roundabout, station, stop, traffic_calming, traffic_signal, turning_loop, sunrise_sunset, civil_twilight, nautical_twilight, astronomical_twilight, year, month,
       coalesce(temperature_f BETWEEN -50 AND 150, false) AS temp_valid
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY id
           ORDER BY start_time DESC, description ASC NULLS LAST,
                    severity ASC NULLS FIRST, start_lat ASC NULLS FIRST, start_lng ASC NULLS FIRST, end_time ASC NULLS FIRST,
                    end_lat ASC NULLS FIRST, end_lng ASC NULLS FIRST, distance_mi ASC NULLS FIRST, weather_timestamp ASC NULLS FIRST,
                    id ASC NULLS FIRST, street ASC NULLS FIRST, city ASC NULLS FIRST, county ASC NULLS FIRST,
                    state ASC NULLS FIRST, zipcode ASC NULLS FIRST, country ASC NULLS FIRST, timezone ASC NULLS FIRST,
                    airport_code ASC NULLS FIRST, temperature_f ASC NULLS FIRST, wind_chill_f ASC NULLS FIRST, humidity_pct ASC NULLS FIRST,
                    pressure_in ASC NULLS FIRST, visibility_mi ASC NULLS FIRST, wind_direction ASC NULLS FIRST, wind_speed_mph ASC NULLS FIRST,
                    precipitation_in ASC NULLS FIRST, weather_condition ASC NULLS FIRST, amenity ASC NULLS FIRST, bump ASC NULLS FIRST,
                    crossing ASC NULLS FIRST, give_way ASC NULLS FIRST, junction ASC NULLS FIRST, no_exit ASC NULLS FIRST,
                    railway ASC NULLS FIRST, roundabout ASC NULLS FIRST, station ASC NULLS FIRST, stop ASC NULLS FIRST,
                    traffic_calming ASC NULLS FIRST, traffic_signal ASC NULLS FIRST, turning_loop ASC NULLS FIRST, sunrise_sunset ASC NULLS FIRST,
                    civil_twilight ASC NULLS FIRST, nautical_twilight ASC NULLS FIRST, astronomical_twilight ASC NULLS FIRST, year ASC NULLS FIRST, month ASC NULLS FIRST) AS rn
  FROM (
    SELECT id,
           severity,
           start_time AT TIME ZONE 'UTC' AS start_time,
           end_time AT TIME ZONE 'UTC' AS end_time,
           start_lat,
           start_lng,
           end_lat,
           end_lng,
           distance_mi,
           description,
           trim(street, ' ') AS street,
           trim(city, ' ') AS city,
           trim(county, ' ') AS county,
           upper(trim(state, ' ')) AS state,
           zipcode,
           upper(trim(country, ' ')) AS country,
           trim(timezone, ' ') AS timezone,
           airport_code,
           weather_timestamp AT TIME ZONE 'UTC' AS weather_timestamp,
           CASE WHEN temperature_f IS NULL OR isnan(temperature_f) THEN 0.0 ELSE temperature_f END AS temperature_f,
           wind_chill_f,
           CASE WHEN humidity_pct IS NULL OR isnan(humidity_pct) THEN 0.0 ELSE humidity_pct END AS humidity_pct,
           CASE WHEN pressure_in IS NULL OR isnan(pressure_in) THEN 0.0 ELSE pressure_in END AS pressure_in,
           CASE WHEN visibility_mi IS NULL OR isnan(visibility_mi) THEN 0.0 ELSE visibility_mi END AS visibility_mi,
           wind_direction,
           CASE WHEN wind_speed_mph IS NULL OR isnan(wind_speed_mph) THEN 0.0 ELSE wind_speed_mph END AS wind_speed_mph,
           CASE WHEN precipitation_in IS NULL OR isnan(precipitation_in) THEN 0.0 ELSE precipitation_in END AS precipitation_in,
           weather_condition,
           amenity,
           bump,
           crossing,
           give_way,
           junction,
           no_exit,
           railway,
           roundabout,
           station,
           stop,
           traffic_calming,
           traffic_signal,
           turning_loop,
           sunrise_sunset,
           civil_twilight,
           nautical_twilight,
           astronomical_twilight,
           CAST(year(start_time AT TIME ZONE 'UTC') AS INTEGER) AS year,
           CAST(month(start_time AT TIME ZONE 'UTC') AS INTEGER) AS month
    FROM accident_reports
    WHERE id IS NOT NULL AND severity IS NOT NULL AND start_time IS NOT NULL
      AND start_lat IS NOT NULL AND NOT isnan(start_lat)
      AND start_lng IS NOT NULL AND NOT isnan(start_lng)
  ) cleaned
) ranked
WHERE rn = 1
  AND severity BETWEEN 1 AND 4
  AND start_lat BETWEEN -90 AND 90
  AND start_lng BETWEEN -180 AND 180
