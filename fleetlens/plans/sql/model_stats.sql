SELECT * FROM (SELECT COALESCE((SELECT arg_min(r.manufacturer, r.rule_order) FROM manufacturer_rules r WHERE starts_with(upper(g.model), r.prefix)), 'Other') AS manufacturer, model, drive_days, failures, avg_capacity_bytes,
       round(failures::DOUBLE / drive_days::DOUBLE * 365 * 100, 4) AS afr_percent
FROM (SELECT model, COUNT(*)::BIGINT AS drive_days, SUM(failure)::BIGINT AS failures,
             SUM(CASE WHEN capacity_bytes > 0 THEN capacity_bytes END::HUGEINT)::DOUBLE
               / COUNT(CASE WHEN capacity_bytes > 0 THEN capacity_bytes END)::DOUBLE AS avg_capacity_bytes
      FROM (SELECT * FROM drive_stats WHERE model IS NOT NULL AND model <> '') c GROUP BY model) g) m WHERE drive_days >= $min_drive_days
