SELECT file_path, header FROM (SELECT file_path, regexp_replace(line, '\r$', '') AS header FROM snapshot_lines WHERE line_no = 1) h
