-- Conditions holding at least one percent of Silver rows, with their counts.
WITH c AS (SELECT lower(trim(weather_condition, ' ')) AS condition, count(*) AS count_est FROM silver GROUP BY 1)
SELECT condition, count_est FROM c WHERE count_est >= 0.01 * (SELECT count(*) FROM silver)
