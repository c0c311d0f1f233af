-- Per state and year, descriptions mentioning a closure.
SELECT state, year, count(*) AS accidents,
       count(*) FILTER (WHERE regexp_matches(description, 'closed|closure', 'i')) AS closure_mentions
FROM silver GROUP BY state, year
