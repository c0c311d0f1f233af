-- Every raw row under the first Silver step that removed it, or kept.
WITH req AS (
  SELECT id FROM accident_reports
  WHERE id IS NOT NULL AND severity IS NOT NULL AND start_time IS NOT NULL
    AND start_lat IS NOT NULL AND NOT isnan(start_lat) AND start_lng IS NOT NULL AND NOT isnan(start_lng)
), t AS (
  SELECT (SELECT count(*) FROM accident_reports) AS raw, (SELECT count(*) FROM req) AS required,
         (SELECT count(DISTINCT id) FROM req) AS dedup, (SELECT count(*) FROM silver) AS kept
)
SELECT 'missing_required' AS reason, CAST(raw - required AS BIGINT) AS rows FROM t
UNION ALL SELECT 'duplicate', CAST(required - dedup AS BIGINT) FROM t
UNION ALL SELECT 'out_of_range', CAST(dedup - kept AS BIGINT) FROM t
UNION ALL SELECT 'kept', CAST(kept AS BIGINT) FROM t
