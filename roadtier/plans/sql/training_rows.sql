-- Gold rows with label and all 13 model inputs present.
SELECT id, severity, hour_of_day, day_of_week, is_weekend, is_rush_hour, temperature_f, humidity_pct,
       visibility_mi, wind_speed_mph, infrastructure_count, distance_mi, extreme_temp, poor_visibility, heavy_wind
FROM gold
WHERE distance_mi IS NOT NULL AND NOT isnan(distance_mi)
