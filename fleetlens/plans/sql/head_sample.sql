WITH d AS (SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS day, date, serial_number, model, capacity_bytes, failure FROM drive_stats),
edge AS (SELECT min(day) AS day FROM d),
picked AS (SELECT d.* FROM d JOIN edge ON d.day = edge.day
           ORDER BY serial_number ASC NULLS FIRST, model ASC NULLS FIRST, capacity_bytes ASC NULLS FIRST, failure ASC NULLS FIRST LIMIT $n)
SELECT date, serial_number, model, capacity_bytes, failure FROM picked
ORDER BY serial_number ASC NULLS FIRST, model ASC NULLS FIRST, capacity_bytes ASC NULLS FIRST, failure ASC NULLS FIRST
