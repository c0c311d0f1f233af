-- Per state and day: accidents that day and in the seven days ending that day.
WITH d AS (SELECT state, CAST(start_time AS DATE) AS day, count(*) AS accidents FROM silver GROUP BY 1, 2)
SELECT state, day, accidents,
       CAST(sum(accidents) OVER (PARTITION BY state ORDER BY CAST(day - DATE '1970-01-01' AS INTEGER)
                                 RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS accidents_7d
FROM d
