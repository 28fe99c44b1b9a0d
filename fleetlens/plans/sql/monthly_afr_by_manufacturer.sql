SELECT manufacturer, month, COUNT(*)::BIGINT AS drive_days, COALESCE(SUM(failure), 0)::BIGINT AS failures,
       COALESCE(SUM(failure), 0)::DOUBLE / COUNT(*)::DOUBLE * 365 * 100 AS afr_percent
FROM (SELECT COALESCE((SELECT arg_min(r.manufacturer, r.rule_order) FROM manufacturer_rules r WHERE starts_with(upper(c.model), r.prefix)), 'Other') AS manufacturer, strftime(CASE WHEN regexp_full_match(c.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(c.date AS DATE) END, '%Y-%m') AS month, failure FROM (SELECT * FROM drive_stats WHERE model IS NOT NULL AND model <> '') c) t
WHERE month IS NOT NULL GROUP BY manufacturer, month
