SELECT cap AS capacity_bytes, COUNT(*)::BIGINT AS drive_days, COALESCE(SUM(failure), 0)::BIGINT AS failures,
       COUNT(DISTINCT model)::BIGINT AS models, COALESCE(SUM(failure), 0)::DOUBLE / COUNT(*)::DOUBLE * 365 * 100 AS afr_percent
FROM (SELECT *, CASE WHEN capacity_bytes > 0 THEN capacity_bytes END AS cap FROM (SELECT * FROM drive_stats WHERE model IS NOT NULL AND model <> '') c) t GROUP BY cap
