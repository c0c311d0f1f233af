-- Accuracy of always predicting the most common training severity (ties: the smaller).
WITH s AS (
  SELECT severity,
         CASE WHEN CAST(('0x' || substr(md5('42:' || id), 1, 8)) AS BIGINT) % 100 < 80 THEN 'train' ELSE 'test' END AS split
  FROM training
), m AS (
  SELECT severity AS majority FROM s WHERE split = 'train'
  GROUP BY severity ORDER BY count(*) DESC, severity LIMIT 1
)
SELECT CAST(m.majority AS INTEGER) AS majority, count(*) AS test_rows,
       avg(CASE WHEN s.severity = m.majority THEN 1.0 ELSE 0.0 END) AS accuracy
FROM s, m WHERE s.split = 'test' GROUP BY m.majority
