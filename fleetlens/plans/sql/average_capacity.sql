SELECT COUNT(*)::BIGINT AS rows, SUM(COALESCE(capacity_bytes, 0)::HUGEINT)::DOUBLE / COUNT(*)::DOUBLE / 1e12 AS average_capacity_tb FROM drive_stats
