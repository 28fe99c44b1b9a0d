SELECT COUNT(*)::BIGINT AS rows FROM drive_stats
