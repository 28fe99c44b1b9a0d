SELECT CASE WHEN regexp_full_match(c.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(c.date AS DATE) END AS date, model, COALESCE((SELECT arg_min(r.manufacturer, r.rule_order) FROM manufacturer_rules r WHERE starts_with(upper(c.model), r.prefix)), 'Other') AS manufacturer,
       CASE WHEN capacity_bytes > 0 THEN capacity_bytes END AS capacity_bytes, failure
FROM (SELECT * FROM drive_stats WHERE model IS NOT NULL AND model <> '') c
