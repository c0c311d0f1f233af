-- Row counts per stage of the batch chain, plus the Gold column count.
WITH req AS (
  SELECT id FROM accident_reports
  WHERE id IS NOT NULL AND severity IS NOT NULL AND start_time IS NOT NULL
    AND start_lat IS NOT NULL AND NOT isnan(start_lat) AND start_lng IS NOT NULL AND NOT isnan(start_lng)
), split AS (
  SELECT CASE WHEN CAST(('0x' || substr(md5('42:' || id), 1, 8)) AS BIGINT) % 100 < 80 THEN 'train' ELSE 'test' END AS s
  FROM training
)
SELECT 1 AS stage_no, 'raw' AS stage, (SELECT count(*) FROM accident_reports) AS rows
UNION ALL SELECT 2, 'required', (SELECT count(*) FROM req)
UNION ALL SELECT 3, 'deduplicated', (SELECT count(DISTINCT id) FROM req)
UNION ALL SELECT 4, 'silver', (SELECT count(*) FROM silver)
UNION ALL SELECT 5, 'gold', (SELECT count(*) FROM gold)
UNION ALL SELECT 6, 'complete', (SELECT count(*) FROM training)
UNION ALL SELECT 7, 'train', (SELECT count(*) FROM split WHERE s = 'train')
UNION ALL SELECT 8, 'test', (SELECT count(*) FROM split WHERE s = 'test')
UNION ALL SELECT 9, 'gold_columns', 22
