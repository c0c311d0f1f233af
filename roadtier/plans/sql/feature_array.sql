-- The 13 model inputs of each training row as one array of doubles.
SELECT id, severity,
       [CAST(hour_of_day AS DOUBLE), CAST(day_of_week AS DOUBLE), CAST(is_weekend AS DOUBLE), CAST(is_rush_hour AS DOUBLE),
        temperature_f, humidity_pct, visibility_mi, wind_speed_mph, CAST(infrastructure_count AS DOUBLE), distance_mi,
        CAST(extreme_temp AS DOUBLE), CAST(poor_visibility AS DOUBLE), CAST(heavy_wind AS DOUBLE)] AS features
FROM training
