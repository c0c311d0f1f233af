-- Planar distance in degrees between start and end points.
SELECT id, CASE WHEN end_lat IS NULL OR end_lng IS NULL THEN 0.0
                WHEN start_lat IS NULL OR start_lng IS NULL THEN NULL
                ELSE sqrt((end_lat - start_lat) ** 2 + (end_lng - start_lng) ** 2) END AS distance_moved
FROM silver
