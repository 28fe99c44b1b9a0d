SELECT source_file, COUNT(*)::BIGINT AS rows, COUNT(*) FILTER (WHERE failure = 1)::BIGINT AS failures FROM drive_stats GROUP BY source_file
