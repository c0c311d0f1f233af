-- Counties ranked by accidents within their state (dense rank).
SELECT state, county, accidents,
       CAST(dense_rank() OVER (PARTITION BY state ORDER BY accidents DESC) AS INTEGER) AS county_rank
FROM (SELECT state, county, count(*) AS accidents FROM silver
      WHERE state IS NOT NULL AND county IS NOT NULL GROUP BY state, county) c
