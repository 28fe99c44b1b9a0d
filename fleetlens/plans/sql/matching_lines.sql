SELECT file_path, line_no, line FROM snapshot_lines WHERE regexp_matches(line, $pattern)
