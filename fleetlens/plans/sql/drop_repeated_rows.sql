SELECT DISTINCT * FROM drive_stats
