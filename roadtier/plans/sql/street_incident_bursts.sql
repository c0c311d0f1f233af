-- Runs of accidents on one street, each within 30 minutes of the previous.
WITH r AS (
  SELECT state, city, street, start_time, severity,
         CASE WHEN lag(start_time) OVER w IS NULL
                OR epoch_us(start_time) - epoch_us(lag(start_time) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new_run
  FROM silver
  WHERE state IS NOT NULL AND city IS NOT NULL AND street IS NOT NULL
  WINDOW w AS (PARTITION BY state, city, street ORDER BY start_time)
), n AS (
  SELECT *, sum(new_run) OVER (PARTITION BY state, city, street ORDER BY start_time
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no
  FROM r
)
SELECT state, city, street, min(start_time) AS burst_start, max(start_time) AS burst_end,
       count(*) AS accidents, max(severity) AS max_severity
FROM n GROUP BY state, city, street, run_no HAVING count(*) >= 2
