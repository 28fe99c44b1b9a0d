SELECT rows, capacity_bytes FROM (SELECT capacity_bytes, COUNT(*)::BIGINT AS rows FROM drive_stats GROUP BY 1) g
ORDER BY rows DESC, CAST(capacity_bytes AS VARCHAR) DESC NULLS LAST LIMIT $k
