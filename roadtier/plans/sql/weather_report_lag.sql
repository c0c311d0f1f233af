-- Per station, the age of the weather report attached to each accident.
WITH l AS (SELECT airport_code, (epoch_us(start_time) - epoch_us(weather_timestamp)) / 60000000.0 AS lag_min
           FROM silver WHERE weather_timestamp IS NOT NULL AND airport_code IS NOT NULL)
SELECT airport_code, count(*) AS reports, avg(lag_min) AS mean_lag_min, max(lag_min) AS max_lag_min,
       count(*) FILTER (WHERE lag_min > 60) AS stale, count(*) FILTER (WHERE lag_min < 0) AS future
FROM l GROUP BY airport_code
