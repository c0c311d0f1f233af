-- Monthly rates of the three weather flags among Gold rows.
SELECT year, month, count(*) AS accidents,
       avg(extreme_temp) AS extreme_temp_rate, avg(poor_visibility) AS poor_visibility_rate,
       avg(heavy_wind) AS heavy_wind_rate
FROM gold GROUP BY year, month
