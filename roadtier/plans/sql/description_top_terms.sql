-- The 50 terms found in the most descriptions.
WITH t AS (
  SELECT DISTINCT id, term
  FROM (SELECT id, unnest(string_split_regex(lower(description), '[^\p{L}\p{Nd}]+')) AS term
        FROM silver WHERE description IS NOT NULL) x
  WHERE length(term) >= 3
), c AS (SELECT term, count(*) AS rows FROM t GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, term) AS INTEGER) AS rank, term, rows
FROM c ORDER BY rows DESC, term LIMIT 50
