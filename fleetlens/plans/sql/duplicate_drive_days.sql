SELECT date, serial_number, COUNT(*)::BIGINT AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM drive_stats x WHERE x.serial_number = g.serial_number AND x.date IS NOT DISTINCT FROM g.date) u)::BIGINT AS distinct_rows,
       (bool_or(failure = 1) AND bool_or(failure = 0)) IS TRUE AS failure_conflict
FROM drive_stats g GROUP BY date, serial_number HAVING COUNT(*) >= 2
