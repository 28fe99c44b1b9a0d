SELECT COUNT(*) FILTER (WHERE failure = 1)::BIGINT AS failures FROM drive_stats
