SELECT model, COALESCE((SELECT arg_min(r.manufacturer, r.rule_order) FROM manufacturer_rules r WHERE starts_with(upper(m.model), r.prefix)), 'Other') AS manufacturer FROM (SELECT DISTINCT model FROM drive_stats WHERE model IS NOT NULL) m
