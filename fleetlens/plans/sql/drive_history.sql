SELECT serial_number, MIN(day) AS first_date, MAX(day) AS last_date, COUNT(DISTINCT day)::BIGINT AS days_observed,
       COUNT(*)::BIGINT AS rows, COALESCE(bool_or(failure = 1), false) AS failed,
       MIN(day) FILTER (WHERE failure = 1) AS first_failure_date,
       COUNT(DISTINCT NULLIF(model, ''))::BIGINT AS model_texts
FROM (SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS day, * FROM drive_stats) t GROUP BY serial_number
