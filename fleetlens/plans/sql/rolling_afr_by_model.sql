WITH g AS (
  SELECT model, day, COUNT(*)::BIGINT AS dd, COALESCE(SUM(failure), 0)::BIGINT AS f
  FROM (SELECT model, failure,
               CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS day
        FROM drive_stats WHERE model IS NOT NULL AND model <> '') c
  WHERE day IS NOT NULL
  GROUP BY model, day)
SELECT model, day AS date,
       SUM(dd) OVER w::BIGINT AS drive_days_window,
       SUM(f) OVER w::BIGINT AS failures_window,
       (SUM(f) OVER w)::DOUBLE / (SUM(dd) OVER w)::DOUBLE * 365 * 100 AS afr_percent_window
FROM g
WINDOW w AS (PARTITION BY model ORDER BY day RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW)
