SELECT quarter, COUNT(*)::BIGINT AS drive_days, COALESCE(SUM(failure), 0)::BIGINT AS failures,
       COALESCE(SUM(failure), 0)::DOUBLE / COUNT(*)::DOUBLE * 365 * 100 AS annualized_failure_rate_percent
FROM (SELECT *, COALESCE((SELECT min(p.label) FROM report_periods p WHERE CASE WHEN regexp_full_match(s.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(s.date AS DATE) END BETWEEN p.start_date AND p.end_date), 'other') AS quarter FROM drive_stats s) t
GROUP BY quarter
