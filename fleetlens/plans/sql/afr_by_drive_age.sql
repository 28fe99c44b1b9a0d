SELECT age_years, COUNT(*)::BIGINT AS drive_days, COALESCE(SUM(failure), 0)::BIGINT AS failures,
       COALESCE(SUM(failure), 0)::DOUBLE / COUNT(*)::DOUBLE * 365 * 100 AS afr_percent
FROM (SELECT failure,
             CASE WHEN smart_9_raw >= 0 THEN CAST(floor(smart_9_raw / 8766) AS INTEGER) END AS age_years
      FROM drive_stats WHERE model IS NOT NULL AND model <> '') c
GROUP BY age_years
