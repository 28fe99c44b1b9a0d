SELECT 'bad_date' AS rule, COUNT(*) FILTER (WHERE CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END IS NULL)::BIGINT AS rows FROM drive_stats
UNION ALL SELECT 'no_model', COUNT(*) FILTER (WHERE model IS NULL OR model = '')::BIGINT FROM drive_stats
UNION ALL SELECT 'bad_capacity', COUNT(*) FILTER (WHERE capacity_bytes IS NULL OR capacity_bytes <= 0)::BIGINT FROM drive_stats
UNION ALL SELECT 'bad_failure', COUNT(*) FILTER (WHERE failure IS NULL OR failure NOT IN (0, 1))::BIGINT FROM drive_stats
