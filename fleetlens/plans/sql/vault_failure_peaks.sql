WITH failed AS (
    SELECT datacenter, cluster_id, vault_id, serial_number, min(day) AS day
    FROM (
        SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN try_cast(date AS DATE) END AS day
        FROM drive_stats
    )
    WHERE failure = 1 AND day IS NOT NULL
      AND datacenter IS NOT NULL AND cluster_id IS NOT NULL AND vault_id IS NOT NULL
    GROUP BY ALL
),
spans AS (
    SELECT a.datacenter, a.cluster_id, a.vault_id, a.day AS peak_start, count(DISTINCT b.serial_number) AS peak_failures
    FROM failed a JOIN failed b
      ON a.datacenter = b.datacenter AND a.cluster_id = b.cluster_id AND a.vault_id = b.vault_id
     AND b.day - a.day BETWEEN 0 AND 6
    GROUP BY ALL
),
totals AS (
    SELECT datacenter, cluster_id, vault_id, count(*) AS failed_drives FROM failed GROUP BY ALL
)
SELECT datacenter, cluster_id, vault_id, failed_drives, peak_failures, peak_start
FROM totals JOIN spans USING (datacenter, cluster_id, vault_id)
QUALIFY row_number() OVER (
    PARTITION BY datacenter, cluster_id, vault_id ORDER BY peak_failures DESC, peak_start
) = 1
