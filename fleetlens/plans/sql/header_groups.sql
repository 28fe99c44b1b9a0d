SELECT header, CAST(len(string_split(header, ',')) AS INTEGER) AS columns, COUNT(*)::BIGINT AS files FROM (SELECT file_path, regexp_replace(line, '\r$', '') AS header FROM snapshot_lines WHERE line_no = 1) h GROUP BY header
