SELECT model, dd1 AS drive_days_2025_q3, f1::DOUBLE / dd1::DOUBLE * 365 * 100 AS afr_2025_q3,
       dd2 AS drive_days_2026_q1, f2::DOUBLE / dd2::DOUBLE * 365 * 100 AS afr_2026_q1,
       f2::DOUBLE / dd2::DOUBLE * 365 * 100 - f1::DOUBLE / dd1::DOUBLE * 365 * 100 AS afr_change
FROM (SELECT model,
        COUNT(*) FILTER (WHERE quarter = '2025_Q3')::BIGINT AS dd1, COALESCE(SUM(failure) FILTER (WHERE quarter = '2025_Q3'), 0) AS f1,
        COUNT(*) FILTER (WHERE quarter = '2026_Q1')::BIGINT AS dd2, COALESCE(SUM(failure) FILTER (WHERE quarter = '2026_Q1'), 0) AS f2
 FROM (SELECT c.*, COALESCE((SELECT min(p.label) FROM report_periods p WHERE CASE WHEN regexp_full_match(c.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(c.date AS DATE) END BETWEEN p.start_date AND p.end_date), 'other') AS quarter FROM (SELECT * FROM drive_stats WHERE model IS NOT NULL AND model <> '') c) q GROUP BY model) t WHERE dd1 >= GREATEST($min_drive_days, 1) AND dd2 >= GREATEST($min_drive_days, 1)
