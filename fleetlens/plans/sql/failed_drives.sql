WITH d AS (SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS day, * FROM drive_stats),
f AS (SELECT serial_number, MIN(day) AS failure_date FROM d WHERE failure = 1 AND day IS NOT NULL GROUP BY serial_number),
m AS (SELECT f.serial_number, f.failure_date, MIN(d.model) AS model FROM f JOIN d ON d.serial_number = f.serial_number AND d.day = f.failure_date AND d.failure = 1 GROUP BY 1, 2)
SELECT m.serial_number, m.failure_date, m.model, COALESCE((SELECT arg_min(r.manufacturer, r.rule_order) FROM manufacturer_rules r WHERE starts_with(upper(m.model), r.prefix)), 'Other') AS manufacturer,
       (SELECT COUNT(*) FROM d WHERE d.serial_number = m.serial_number AND d.day > m.failure_date)::BIGINT AS rows_after
FROM m
