SELECT model, COUNT(DISTINCT capacity_bytes)::BIGINT AS capacities, MIN(capacity_bytes) AS min_capacity, MAX(capacity_bytes) AS max_capacity
FROM (SELECT * FROM drive_stats WHERE model IS NOT NULL AND model <> '') c WHERE capacity_bytes > 0 GROUP BY model HAVING COUNT(DISTINCT capacity_bytes) >= 2
