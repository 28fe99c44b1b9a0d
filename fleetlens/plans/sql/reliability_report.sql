SELECT * FROM (SELECT manufacturer, model, drive_days, failures, avg_capacity_bytes, afr_percent,
       CAST(RANK() OVER (ORDER BY afr_percent DESC NULLS LAST) AS INTEGER) AS afr_rank,
       mfr_drive_days, mfr_failures, mfr_afr_percent, share_of_mfr_fleet, afr_vs_mfr_avg
FROM (SELECT m.manufacturer, m.model, m.drive_days, m.failures, m.avg_capacity_bytes, m.afr_percent,
       m.mfr_drive_days, m.mfr_failures, m.mfr_afr_percent,
       round(m.drive_days::DOUBLE / m.mfr_drive_days::DOUBLE, 4) AS share_of_mfr_fleet,
       round(m.afr_percent - m.mfr_afr_percent, 4) AS afr_vs_mfr_avg
FROM (SELECT * FROM (SELECT COALESCE((SELECT arg_min(r.manufacturer, r.rule_order) FROM manufacturer_rules r WHERE starts_with(upper(g.model), r.prefix)), 'Other') AS manufacturer, model, drive_days, failures, avg_capacity_bytes,
       round(failures::DOUBLE / drive_days::DOUBLE * 365 * 100, 4) AS afr_percent
FROM (SELECT model, COUNT(*)::BIGINT AS drive_days, SUM(failure)::BIGINT AS failures,
             SUM(CASE WHEN capacity_bytes > 0 THEN capacity_bytes END::HUGEINT)::DOUBLE
               / COUNT(CASE WHEN capacity_bytes > 0 THEN capacity_bytes END)::DOUBLE AS avg_capacity_bytes
      FROM (SELECT * FROM drive_stats WHERE model IS NOT NULL AND model <> '') c GROUP BY model) g) a JOIN (SELECT manufacturer, COUNT(*)::BIGINT AS mfr_drive_days, SUM(failure)::BIGINT AS mfr_failures,
       round(SUM(failure)::DOUBLE / COUNT(*)::DOUBLE * 365 * 100, 4) AS mfr_afr_percent
FROM (SELECT COALESCE((SELECT arg_min(r.manufacturer, r.rule_order) FROM manufacturer_rules r WHERE starts_with(upper(c.model), r.prefix)), 'Other') AS manufacturer, failure FROM (SELECT * FROM drive_stats WHERE model IS NOT NULL AND model <> '') c) t GROUP BY manufacturer) b USING (manufacturer) WHERE a.drive_days >= $min_drive_days) m) x) r ORDER BY afr_rank, model
