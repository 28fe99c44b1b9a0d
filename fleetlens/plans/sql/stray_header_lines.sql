SELECT l.file_path, l.line_no FROM snapshot_lines l JOIN (SELECT file_path, regexp_replace(line, '\r$', '') AS header FROM snapshot_lines WHERE line_no = 1) h ON l.file_path = h.file_path
WHERE l.line_no > 1 AND regexp_replace(l.line, '\r$', '') = h.header
