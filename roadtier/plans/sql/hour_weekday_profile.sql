-- Accident counts and mean severity per weekday and hour of Gold rows.
SELECT day_of_week, hour_of_day, count(*) AS accidents, avg(severity) AS mean_severity
FROM gold GROUP BY day_of_week, hour_of_day
