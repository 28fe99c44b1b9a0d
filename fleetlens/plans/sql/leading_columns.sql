SELECT date, serial_number, model, capacity_bytes, failure FROM drive_stats
