SELECT rows, model FROM (SELECT NULLIF(model, '') AS model, COUNT(*)::BIGINT AS rows FROM drive_stats GROUP BY 1) g
ORDER BY rows DESC, model DESC NULLS LAST LIMIT $k
