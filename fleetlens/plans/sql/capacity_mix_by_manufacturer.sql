SELECT manufacturer, cap AS capacity_bytes, COUNT(*)::BIGINT AS drive_days,
       COUNT(*)::DOUBLE / SUM(COUNT(*)) OVER (PARTITION BY manufacturer)::DOUBLE AS share
FROM (SELECT COALESCE((SELECT arg_min(r.manufacturer, r.rule_order) FROM manufacturer_rules r WHERE starts_with(upper(c.model), r.prefix)), 'Other') AS manufacturer, CASE WHEN capacity_bytes > 0 THEN capacity_bytes END AS cap FROM (SELECT * FROM drive_stats WHERE model IS NOT NULL AND model <> '') c) t
GROUP BY manufacturer, cap
