-- Per state, Silver rows whose filled temperature lies outside -50..150 F, and their share.
SELECT state, count(*) AS accidents,
       count(*) FILTER (WHERE NOT temp_valid) AS invalid_temperature,
       count(*) FILTER (WHERE NOT temp_valid) / count(*) AS invalid_share
FROM silver GROUP BY state
