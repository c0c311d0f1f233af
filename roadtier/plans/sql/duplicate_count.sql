-- Rows just before deduplication, distinct ids, rows removed.
WITH req AS (
  SELECT id FROM accident_reports
  WHERE id IS NOT NULL AND severity IS NOT NULL AND start_time IS NOT NULL
    AND start_lat IS NOT NULL AND NOT isnan(start_lat) AND start_lng IS NOT NULL AND NOT isnan(start_lng)
)
SELECT count(*) AS rows_before, count(DISTINCT id) AS rows_after, count(*) - count(DISTINCT id) AS removed FROM req
