WITH q AS (SELECT * FROM (SELECT c.*, COALESCE((SELECT min(p.label) FROM report_periods p WHERE CASE WHEN regexp_full_match(c.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(c.date AS DATE) END BETWEEN p.start_date AND p.end_date), 'other') AS quarter FROM (SELECT * FROM drive_stats WHERE model IS NOT NULL AND model <> '') c) t WHERE quarter <> 'other'),
ms AS (SELECT quarter, COALESCE((SELECT arg_min(r.manufacturer, r.rule_order) FROM manufacturer_rules r WHERE starts_with(upper(g.model), r.prefix)), 'Other') AS manufacturer, model, drive_days, failures, avg_capacity_bytes,
              round(failures::DOUBLE / drive_days::DOUBLE * 365 * 100, 4) AS afr_percent
       FROM (SELECT quarter, model, COUNT(*)::BIGINT AS drive_days, SUM(failure)::BIGINT AS failures,
                    SUM(CASE WHEN capacity_bytes > 0 THEN capacity_bytes END::HUGEINT)::DOUBLE
                      / COUNT(CASE WHEN capacity_bytes > 0 THEN capacity_bytes END)::DOUBLE AS avg_capacity_bytes
             FROM q GROUP BY quarter, model) g),
mf AS (SELECT quarter, manufacturer, SUM(drive_days)::BIGINT AS mfr_drive_days, SUM(failures)::BIGINT AS mfr_failures,
              round(SUM(failures)::DOUBLE / SUM(drive_days)::DOUBLE * 365 * 100, 4) AS mfr_afr_percent
       FROM ms GROUP BY quarter, manufacturer),
kept AS (SELECT * FROM ms JOIN mf USING (quarter, manufacturer) WHERE drive_days >= $min_drive_days)
SELECT quarter, manufacturer, model, drive_days, failures, avg_capacity_bytes, afr_percent,
       CAST(RANK() OVER (PARTITION BY quarter ORDER BY afr_percent DESC NULLS LAST) AS INTEGER) AS afr_rank,
       mfr_drive_days, mfr_failures, mfr_afr_percent,
       round(drive_days::DOUBLE / mfr_drive_days::DOUBLE, 4) AS share_of_mfr_fleet,
       round(afr_percent - mfr_afr_percent, 4) AS afr_vs_mfr_avg
FROM kept ORDER BY quarter, afr_rank, model
