-- Largest gap between the cumulative distributions of a model input in one month and a year earlier.
WITH v AS (
  SELECT year, month, unnest(['hour_of_day', 'day_of_week', 'is_weekend', 'is_rush_hour', 'temperature_f', 'humidity_pct',
           'visibility_mi', 'wind_speed_mph', 'infrastructure_count', 'distance_mi', 'extreme_temp', 'poor_visibility', 'heavy_wind']) AS feature,
         unnest([hour_of_day, day_of_week, is_weekend, is_rush_hour, temperature_f, humidity_pct,
           visibility_mi, wind_speed_mph, infrastructure_count, distance_mi, extreme_temp, poor_visibility, heavy_wind]::DOUBLE[]) AS value
  FROM training
), months AS (
  SELECT year, month, feature, count(*) AS n, avg(value) AS mean, list(value) AS vals FROM v GROUP BY ALL
)
SELECT a.year, a.month, a.feature, a.n AS rows, b.n AS rows_before, a.mean, b.mean AS mean_before,
       list_max(list_transform(list_distinct(list_concat(a.vals, b.vals)), lambda x:
         abs(len(list_filter(a.vals, lambda y: y <= x)) / a.n - len(list_filter(b.vals, lambda y: y <= x)) / b.n))) AS drift
FROM months a JOIN months b ON b.year = a.year - 1 AND b.month = a.month AND b.feature = a.feature
