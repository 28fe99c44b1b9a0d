SELECT model, COUNT(*)::BIGINT AS drive_days, SUM(failure)::BIGINT AS failures,
       round(SUM(failure)::DOUBLE / COUNT(*)::DOUBLE * 365 * 100, 4) AS afr_percent
FROM (SELECT * FROM drive_stats WHERE model IS NOT NULL AND model <> '') c GROUP BY model HAVING COUNT(*) >= $min_drive_days
ORDER BY afr_percent DESC NULLS LAST, model ASC LIMIT $k
