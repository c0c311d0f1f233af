-- Accidents 1 to 120 minutes after another within 2 miles that still affects traffic.
SELECT b.id, b.start_time,
       first(a.id ORDER BY a.start_time DESC, a.id) AS primary_id,
       (epoch_us(b.start_time) - epoch_us(max(a.start_time))) / 6e7 AS delay_min,
       count(*) AS primaries
FROM silver a JOIN silver b
  ON b.start_time >= a.start_time + INTERVAL 1 MINUTE AND b.start_time <= a.start_time + INTERVAL 2 HOUR
WHERE a.id <> b.id AND b.start_time <= a.end_time
  AND 2 * 3958.8 * asin(sqrt(pow(sin(radians(b.start_lat - a.start_lat) / 2), 2)
      + cos(radians(a.start_lat)) * cos(radians(b.start_lat)) * pow(sin(radians(b.start_lng - a.start_lng) / 2), 2))) <= 2
GROUP BY b.id, b.start_time
