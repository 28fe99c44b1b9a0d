SELECT COUNT(*)::BIGINT AS drive_days FROM (SELECT * FROM drive_stats WHERE model IS NOT NULL AND model <> '') c
