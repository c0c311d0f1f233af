-- The three streets with the most accidents in every city.
SELECT state, city, rank, street, accidents FROM (
  SELECT state, city, street, accidents,
         CAST(row_number() OVER (PARTITION BY state, city ORDER BY accidents DESC, street) AS INTEGER) AS rank
  FROM (SELECT state, city, street, count(*) AS accidents FROM silver
        WHERE state IS NOT NULL AND city IS NOT NULL AND street IS NOT NULL
        GROUP BY state, city, street) s
) r WHERE rank <= 3
