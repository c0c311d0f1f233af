-- Gold feature rows derived from Silver rows (processing time left out).
SELECT severity,
       CAST(hour(start_time) AS INTEGER) AS hour_of_day,
       CAST(dayofweek(start_time) + 1 AS INTEGER) AS day_of_week,
       CASE WHEN dayofweek(start_time) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN hour(start_time) BETWEEN 7 AND 9 OR hour(start_time) BETWEEN 16 AND 19 THEN 1 ELSE 0 END AS is_rush_hour,
       start_lat, start_lng, state, temperature_f, humidity_pct, visibility_mi, wind_speed_mph,
       CASE WHEN temperature_f < 32 OR temperature_f > 100 THEN 1 ELSE 0 END AS extreme_temp,
       CASE WHEN visibility_mi < 2 THEN 1 ELSE 0 END AS poor_visibility,
       CASE WHEN wind_speed_mph > 30 THEN 1 ELSE 0 END AS heavy_wind,
       CAST(coalesce(CAST(amenity AS INTEGER), 0) + coalesce(CAST(bump AS INTEGER), 0) + coalesce(CAST(crossing AS INTEGER), 0) + coalesce(CAST(give_way AS INTEGER), 0) + coalesce(CAST(junction AS INTEGER), 0) + coalesce(CAST(railway AS INTEGER), 0) + coalesce(CAST(roundabout AS INTEGER), 0) + coalesce(CAST(station AS INTEGER), 0) + coalesce(CAST(stop AS INTEGER), 0) + coalesce(CAST(traffic_signal AS INTEGER), 0) AS INTEGER) AS infrastructure_count,
       distance_mi, id, year, month, start_time
FROM silver
