SELECT NULLIF(model, '') AS model, COUNT(*)::BIGINT AS rows FROM drive_stats GROUP BY 1
