-- Severity and affected distance by number of nearby road features.
SELECT infrastructure_count, count(*) AS accidents, avg(severity) AS mean_severity,
       avg(CASE WHEN distance_mi IS NOT NULL AND NOT isnan(distance_mi) THEN distance_mi END) AS mean_distance_mi
FROM gold GROUP BY infrastructure_count
