SELECT day AS date, COUNT(*)::BIGINT AS rows, COUNT(DISTINCT serial_number)::BIGINT AS drives,
       COUNT(*) FILTER (WHERE failure = 1)::BIGINT AS failures,
       COUNT(DISTINCT serial_number) FILTER (WHERE failure = 1)::BIGINT AS failed_drives
FROM (SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS day, serial_number, failure FROM drive_stats) t WHERE day IS NOT NULL GROUP BY day ORDER BY day
