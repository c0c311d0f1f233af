-- Pairs of distinct ids with the same severity, minute and 0.001-degree spot.
WITH k AS (SELECT id, severity, date_trunc('minute', start_time) AS minute,
                  floor(start_lat * 1000) AS la, floor(start_lng * 1000) AS lo FROM silver)
SELECT a.id AS id_a, b.id AS id_b, a.minute, a.severity
FROM k a JOIN k b ON a.severity = b.severity AND a.minute = b.minute AND a.la = b.la AND a.lo = b.lo
WHERE a.id < b.id
