SELECT column_name, non_null, non_null::DOUBLE / NULLIF(total, 0)::DOUBLE AS fill_ratio FROM (
SELECT 'date' AS column_name, COUNT(date)::BIGINT AS non_null, COUNT(*) AS total FROM drive_stats
UNION ALL SELECT 'serial_number' AS column_name, COUNT(serial_number)::BIGINT AS non_null, COUNT(*) AS total FROM drive_stats
UNION ALL SELECT 'model' AS column_name, COUNT(model)::BIGINT AS non_null, COUNT(*) AS total FROM drive_stats
UNION ALL SELECT 'capacity_bytes' AS column_name, COUNT(capacity_bytes)::BIGINT AS non_null, COUNT(*) AS total FROM drive_stats
UNION ALL SELECT 'failure' AS column_name, COUNT(failure)::BIGINT AS non_null, COUNT(*) AS total FROM drive_stats
UNION ALL SELECT 'datacenter' AS column_name, COUNT(datacenter)::BIGINT AS non_null, COUNT(*) AS total FROM drive_stats
UNION ALL SELECT 'cluster_id' AS column_name, COUNT(cluster_id)::BIGINT AS non_null, COUNT(*) AS total FROM drive_stats
UNION ALL SELECT 'vault_id' AS column_name, COUNT(vault_id)::BIGINT AS non_null, COUNT(*) AS total FROM drive_stats
UNION ALL SELECT 'pod_id' AS column_name, COUNT(pod_id)::BIGINT AS non_null, COUNT(*) AS total FROM drive_stats
UNION ALL SELECT 'pod_slot_num' AS column_name, COUNT(pod_slot_num)::BIGINT AS non_null, COUNT(*) AS total FROM drive_stats
UNION ALL SELECT 'is_legacy_format' AS column_name, COUNT(is_legacy_format)::BIGINT AS non_null, COUNT(*) AS total FROM drive_stats
UNION ALL SELECT 'smart_1_normalized' AS column_name, COUNT(smart_1_normalized)::BIGINT AS non_null, COUNT(*) AS total FROM drive_stats
UNION ALL SELECT 'smart_5_raw' AS column_name, COUNT(smart_5_raw)::BIGINT AS non_null, COUNT(*) AS total FROM drive_stats
UNION ALL SELECT 'smart_9_raw' AS column_name, COUNT(smart_9_raw)::BIGINT AS non_null, COUNT(*) AS total FROM drive_stats
UNION ALL SELECT 'smart_187_raw' AS column_name, COUNT(smart_187_raw)::BIGINT AS non_null, COUNT(*) AS total FROM drive_stats
UNION ALL SELECT 'smart_194_raw' AS column_name, COUNT(smart_194_raw)::BIGINT AS non_null, COUNT(*) AS total FROM drive_stats
UNION ALL SELECT 'smart_197_raw' AS column_name, COUNT(smart_197_raw)::BIGINT AS non_null, COUNT(*) AS total FROM drive_stats
UNION ALL SELECT 'smart_198_raw' AS column_name, COUNT(smart_198_raw)::BIGINT AS non_null, COUNT(*) AS total FROM drive_stats
UNION ALL SELECT 'source_file' AS column_name, COUNT(source_file)::BIGINT AS non_null, COUNT(*) AS total FROM drive_stats
) t
