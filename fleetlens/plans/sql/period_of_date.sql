SELECT date, COALESCE((SELECT min(p.label) FROM report_periods p WHERE CASE WHEN regexp_full_match(d.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(d.date AS DATE) END BETWEEN p.start_date AND p.end_date), 'other') AS period FROM (SELECT DISTINCT date FROM drive_stats) d
