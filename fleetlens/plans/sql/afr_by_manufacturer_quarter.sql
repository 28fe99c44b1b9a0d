SELECT manufacturer, quarter, COUNT(*)::BIGINT AS drive_days, COALESCE(SUM(failure), 0)::BIGINT AS failures,
       COALESCE(SUM(failure), 0)::DOUBLE / COUNT(*)::DOUBLE * 365 * 100 AS afr_percent
FROM (SELECT q.*, COALESCE((SELECT arg_min(r.manufacturer, r.rule_order) FROM manufacturer_rules r WHERE starts_with(upper(q.model), r.prefix)), 'Other') AS manufacturer FROM (SELECT c.*, COALESCE((SELECT min(p.label) FROM report_periods p WHERE CASE WHEN regexp_full_match(c.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(c.date AS DATE) END BETWEEN p.start_date AND p.end_date), 'other') AS quarter FROM (SELECT * FROM drive_stats WHERE model IS NOT NULL AND model <> '') c) q) t GROUP BY manufacturer, quarter
