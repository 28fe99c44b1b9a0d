SELECT manufacturer, mfr_drive_days, mfr_failures, mfr_afr_percent,
       CAST(RANK() OVER (ORDER BY mfr_afr_percent DESC NULLS LAST) AS INTEGER) AS mfr_rank
FROM (SELECT manufacturer, COUNT(*)::BIGINT AS mfr_drive_days, SUM(failure)::BIGINT AS mfr_failures,
       round(SUM(failure)::DOUBLE / COUNT(*)::DOUBLE * 365 * 100, 4) AS mfr_afr_percent
FROM (SELECT COALESCE((SELECT arg_min(r.manufacturer, r.rule_order) FROM manufacturer_rules r WHERE starts_with(upper(c.model), r.prefix)), 'Other') AS manufacturer, failure FROM (SELECT * FROM drive_stats WHERE model IS NOT NULL AND model <> '') c) t GROUP BY manufacturer) s ORDER BY mfr_rank, manufacturer
