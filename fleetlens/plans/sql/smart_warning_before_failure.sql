WITH failures AS (
    SELECT serial_number, min(date) AS failure_day FROM drive_health WHERE failure = 1 GROUP BY serial_number
),
readings AS (
    SELECT serial_number, date, 'smart_5_raw' AS counter, smart_5_raw AS reading FROM drive_health
    UNION ALL
    SELECT serial_number, date, 'smart_187_raw', smart_187_raw FROM drive_health
    UNION ALL
    SELECT serial_number, date, 'smart_197_raw', smart_197_raw FROM drive_health
),
drives AS (
    SELECT counter, serial_number, failure_day, min(date) FILTER (WHERE reading > 0) AS warned
    FROM readings LEFT JOIN failures USING (serial_number)
    WHERE reading IS NOT NULL AND (failure_day IS NULL OR date < failure_day)
    GROUP BY ALL
)
SELECT
    counter,
    count(serial_number) FILTER (WHERE failure_day IS NOT NULL) AS failed_drives,
    count(serial_number) FILTER (WHERE failure_day IS NOT NULL AND warned IS NOT NULL) AS failed_warned,
    count(serial_number) FILTER (WHERE failure_day IS NULL) AS healthy_drives,
    count(serial_number) FILTER (WHERE failure_day IS NULL AND warned IS NOT NULL) AS healthy_warned,
    avg(failure_day - warned) AS mean_lead_days
FROM (VALUES ('smart_5_raw'), ('smart_187_raw'), ('smart_197_raw')) AS counters(counter)
LEFT JOIN drives USING (counter)
GROUP BY counter
