-- Silver state values missing from the state lookup, null included.
SELECT state, count(*) AS accidents FROM silver
WHERE state IS NULL OR state NOT IN (SELECT state FROM state_lookup WHERE state IS NOT NULL)
GROUP BY state
