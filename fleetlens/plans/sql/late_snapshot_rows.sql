SELECT source_file, COUNT(*)::BIGINT AS late_rows, MAX(lag)::INTEGER AS max_days_late
FROM (SELECT source_file, date_diff('day', CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END, CASE WHEN regexp_full_match(regexp_extract(regexp_extract(source_file, '[^/]*$'), '[0-9]{4}-[0-9]{2}-[0-9]{2}'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(regexp_extract(regexp_extract(source_file, '[^/]*$'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) END) AS lag FROM drive_stats) t
WHERE lag > 0 GROUP BY source_file
