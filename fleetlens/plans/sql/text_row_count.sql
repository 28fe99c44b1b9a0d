SELECT COUNT(*)::BIGINT AS lines,
       COUNT(*) FILTER (WHERE regexp_replace(l.line, '\r$', '') = '')::BIGINT AS blank_lines,
       COUNT(*) FILTER (WHERE regexp_replace(l.line, '\r$', '') = h.header)::BIGINT AS header_repeats
FROM snapshot_lines l LEFT JOIN (SELECT file_path, regexp_replace(line, '\r$', '') AS header FROM snapshot_lines WHERE line_no = 1) h ON l.file_path = h.file_path WHERE l.line_no > 1
