-- Impact duration per severity, impossible durations counted apart.
WITH s AS (SELECT severity, end_time, start_time,
                  (epoch_us(end_time) - epoch_us(start_time)) / 60000000.0 AS duration_min FROM silver)
SELECT severity, count(*) AS accidents,
       count(*) FILTER (WHERE end_time IS NULL) AS no_end,
       count(*) FILTER (WHERE end_time < start_time) AS negative,
       avg(duration_min) FILTER (WHERE duration_min >= 0) AS mean_duration_min,
       max(duration_min) FILTER (WHERE duration_min >= 0) AS max_duration_min
FROM s GROUP BY severity
