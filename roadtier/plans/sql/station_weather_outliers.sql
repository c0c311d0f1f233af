WITH flagged AS (
    SELECT airport_code,
           coalesce(wind_speed_mph > 200 AND NOT isnan(wind_speed_mph), false) AS wind,
           coalesce(pressure_in = 0, false) AS pressure,
           coalesce((temperature_f < -60 OR temperature_f > 140) AND NOT isnan(temperature_f), false) AS temperature
    FROM accident_reports
    WHERE airport_code IS NOT NULL
)
SELECT airport_code,
       count(*) AS reports,
       count(*) FILTER (WHERE wind) AS wind_outliers,
       count(*) FILTER (WHERE pressure) AS pressure_outliers,
       count(*) FILTER (WHERE temperature) AS temperature_outliers,
       count(*) FILTER (WHERE wind OR pressure OR temperature) AS outlier_reports,
       count(*) FILTER (WHERE wind OR pressure OR temperature) / count(*) AS outlier_share
FROM flagged
GROUP BY airport_code
HAVING count(*) FILTER (WHERE wind OR pressure OR temperature) > 0
