SELECT model, drive_days, failures, failures::DOUBLE / drive_days::DOUBLE * 365 * 100 AS annualized_failure_rate_percent
FROM (SELECT NULLIF(model, '') AS model, COUNT(*)::BIGINT AS drive_days, COALESCE(SUM(failure), 0)::BIGINT AS failures
      FROM drive_stats GROUP BY 1) g
WHERE drive_days >= $min_drive_days
ORDER BY annualized_failure_rate_percent DESC, model ASC NULLS FIRST
