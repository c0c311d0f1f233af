-- The 20 (state, city) pairs with the most accidents.
SELECT CAST(row_number() OVER (ORDER BY accidents DESC, state, city) AS INTEGER) AS rank, state, city, accidents
FROM (SELECT state, city, count(*) AS accidents FROM silver
      WHERE state IS NOT NULL AND city IS NOT NULL GROUP BY state, city) c
ORDER BY accidents DESC, state, city LIMIT 20
