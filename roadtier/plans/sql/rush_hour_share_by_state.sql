-- Per state, accidents starting in rush hours and their share.
SELECT state, count(*) AS accidents, CAST(sum(is_rush_hour) AS BIGINT) AS rush_hour_accidents,
       sum(is_rush_hour) / count(*) AS rush_share
FROM gold GROUP BY state
