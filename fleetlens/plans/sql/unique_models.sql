SELECT (COUNT(DISTINCT NULLIF(model, '')) + MAX(CASE WHEN NULLIF(model, '') IS NULL THEN 1 ELSE 0 END))::BIGINT AS unique_models FROM drive_stats
