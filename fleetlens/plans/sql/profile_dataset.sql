WITH t AS (SELECT NULLIF(model, '') AS m, * FROM drive_stats),
pm AS (SELECT m, COUNT(*) AS dd FROM t GROUP BY m)
SELECT (SELECT COUNT(*) FROM t)::BIGINT AS rows,
       (SELECT COUNT(*) FROM pm)::BIGINT AS unique_models,
       (SELECT COUNT(*) FILTER (WHERE failure = 1) FROM t)::BIGINT AS failures,
       (SELECT SUM(COALESCE(capacity_bytes, 0)::HUGEINT)::DOUBLE / COUNT(*)::DOUBLE / 1e12 FROM t) AS average_capacity_tb,
       (SELECT COUNT(*) FROM pm WHERE dd >= 100000)::BIGINT AS rated_models,
       (SELECT COUNT(DISTINCT COALESCE((SELECT min(p.label) FROM report_periods p WHERE CASE WHEN regexp_full_match(s.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(s.date AS DATE) END BETWEEN p.start_date AND p.end_date), 'other')) FROM drive_stats s)::BIGINT AS periods
