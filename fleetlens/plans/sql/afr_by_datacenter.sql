SELECT datacenter, COUNT(*)::BIGINT AS drive_days, COALESCE(SUM(failure), 0)::BIGINT AS failures,
       COUNT(DISTINCT serial_number)::BIGINT AS drives, COALESCE(SUM(failure), 0)::DOUBLE / COUNT(*)::DOUBLE * 365 * 100 AS afr_percent
FROM (SELECT * FROM drive_stats WHERE model IS NOT NULL AND model <> '') c GROUP BY datacenter
